SELECT worker_id, count(*) AS judgements, count(*) FILTER (is_test) AS tests,
       count(*) FILTER (is_test AND airline_sentiment = sentiment_gold) AS correct,
       correct / nullif(tests, 0) AS accuracy,
       arg_max(trust, judgement_id) FILTER (isfinite(trust)) AS latest_trust
FROM (${graded_judgements})
WHERE worker_id IS NOT NULL
GROUP BY worker_id
