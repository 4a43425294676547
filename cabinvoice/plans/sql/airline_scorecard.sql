SELECT airline,
       count(*) AS judgements,
       count(DISTINCT tweet_id) AS tweets,
       count(*) FILTER (airline_sentiment = 'negative') AS negative,
       count(*) FILTER (airline_sentiment = 'neutral') AS neutral,
       count(*) FILTER (airline_sentiment = 'positive') AS positive,
       (positive - negative) / nullif(negative + neutral + positive, 0) AS net_sentiment,
       count(*) FILTER (is_delay) AS delay_mentions,
       (
           SELECT min(negativereason)
           FROM (${ranked_reasons}) AS reasons
           WHERE rank = 1 AND reasons.airline IS NOT DISTINCT FROM flagged.airline
       ) AS top_reason
FROM (${flagged_feedback}) AS flagged
GROUP BY airline
