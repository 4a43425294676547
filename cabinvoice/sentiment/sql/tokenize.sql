WITH tweets AS (FROM gold)
SELECT row_id, tokens, len(tokens) AS token_count FROM (${tokenized_tweets})
