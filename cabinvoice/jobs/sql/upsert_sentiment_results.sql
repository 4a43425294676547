WITH deciding AS (
    FROM gold_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC, update_id DESC) = 1
),
tweets AS (
    SELECT row_id, text, airline_sentiment_gold FROM gold ANTI JOIN deciding USING (row_id)
    UNION ALL
    SELECT row_id, text, airline_sentiment_gold FROM deciding WHERE withdrawn IS NOT TRUE
)
FROM (${graded_tweets})
