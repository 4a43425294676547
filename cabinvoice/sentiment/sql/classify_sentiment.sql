WITH tweets AS (SELECT judgement_id, text FROM feedback)
SELECT judgement_id, score::DOUBLE AS score, hits, score::DOUBLE / nullif(hits, 0) AS mean_score,
       sentiment
FROM (${scored_tweets})
