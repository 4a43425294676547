-- Each annotator's last valid answer on each tweet.
SELECT tweet_id, worker_id, airline, golden, airline_sentiment AS answer,
       if(trust BETWEEN 0 AND 1, trust, 0)::VARCHAR::DECIMAL(18, 6) AS weight
FROM feedback
WHERE tweet_id IS NOT NULL AND worker_id IS NOT NULL
  AND airline_sentiment IN ('negative', 'neutral', 'positive')
QUALIFY row_number() OVER (PARTITION BY tweet_id, worker_id ORDER BY judgement_id DESC) = 1
