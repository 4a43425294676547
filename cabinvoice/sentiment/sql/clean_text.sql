WITH tweets AS (FROM gold)
SELECT row_id, cleaned AS text_clean FROM (${tokenized_tweets})
