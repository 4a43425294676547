WITH tweets AS (FROM gold) FROM (${graded_tweets})
