WITH tweets AS (FROM gold WHERE airline_sentiment_gold IN ('negative', 'neutral', 'positive')),
runs AS (
    SELECT DISTINCT row_id, airline_sentiment_gold, unnest(
        [array_to_string(tokens[i:i + 1], ' ') FOR i IN range(1, len(tokens))]
        || [array_to_string(tokens[i:i + 2], ' ') FOR i IN range(1, len(tokens) - 1)]) AS phrase
    FROM (${tokenized_tweets})
),
counts AS (
    SELECT phrase, airline_sentiment_gold AS polarity,
           sum(count(*)) OVER (PARTITION BY phrase)::BIGINT AS row_count, count(*) AS agreeing
    FROM runs
    GROUP BY phrase, polarity
)
SELECT *, agreeing / row_count AS precision
FROM counts
WHERE polarity <> 'neutral' AND row_count >= 10 AND 5 * agreeing >= 4 * row_count
  AND NOT regexp_matches(phrase, array_to_string(${negative_phrases}, '|'))
  AND NOT regexp_matches(phrase, array_to_string(${positive_phrases}, '|'))
