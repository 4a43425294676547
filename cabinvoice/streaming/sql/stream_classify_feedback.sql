WITH tweets AS (SELECT DISTINCT * FROM feedback)
SELECT judgement_id, tweet_id, airline, score::DOUBLE AS score, sentiment,
       coalesce(sentiment = airline_sentiment, false)::BIGINT AS agrees
FROM (${scored_tweets})
