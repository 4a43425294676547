WITH tweets AS (
    SELECT tweet_id, airline, text
    FROM feedback
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY judgement_id) = 1
)
SELECT airline, count(*) AS tweets,
       count(*) FILTER (label = sentiment) AS agreeing,
       count(*) FILTER (label = 'negative') AS crowd_negative,
       count(*) FILTER (sentiment = 'negative') AS classifier_negative,
       agreeing / count(*) AS agreement
FROM (${scored_tweets})
JOIN (${tweet_consensus}) USING (tweet_id)
GROUP BY airline
