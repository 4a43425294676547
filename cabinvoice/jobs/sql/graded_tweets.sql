-- The results table for a relation `tweets`.
SELECT row_id, text, sentiment AS sentiment_analysis, airline_sentiment_gold,
       coalesce(sentiment = airline_sentiment_gold, false)::BIGINT AS accuracy_score
FROM (${scored_tweets})
