WITH tweets AS (FROM gold WHERE airline_sentiment_gold IN ('negative', 'neutral', 'positive')),
phrases AS (
    SELECT unnest(${negative_phrases}) AS phrase, 'negative' AS polarity
    UNION ALL
    SELECT unnest(${positive_phrases}), 'positive'
),
fired AS (
    SELECT *, count(*) OVER (PARTITION BY row_id, polarity) AS in_list
    FROM phrases
    LEFT JOIN (${tokenized_tweets}) ON contains(cleaned, phrase)
)
SELECT phrase, polarity, count(row_id) AS matches,
       count(row_id) FILTER (in_list = 1) AS sole_matches,
       count(row_id) FILTER (airline_sentiment_gold = polarity) AS agreeing,
       agreeing / nullif(matches, 0) AS precision
FROM fired
GROUP BY phrase, polarity
