SELECT *,
       negatives / judgements AS negative_share,
       sum(negatives) OVER week / sum(judgements) OVER week AS negative_share_7d
FROM (
    SELECT airline, make_timestamp(epoch_us(tweet_created))::DATE AS day, count(*) AS judgements,
           count(*) FILTER (airline_sentiment = 'negative') AS negatives
    FROM feedback
    WHERE tweet_created IS NOT NULL AND golden IS NOT TRUE
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY airline ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
