-- The daily summary of the whole feedback table, computed at once.
SELECT make_timestamp(epoch_us(judged_at))::DATE AS day, airline, count(*) AS judgements,
       count(*) FILTER (airline_sentiment = 'negative') AS negatives,
       count(*) FILTER (is_delay) AS delay_mentions,
       avg(trust) FILTER (isfinite(trust)) AS avg_trust
FROM (${flagged_feedback})
GROUP BY ALL
