SELECT judgement_id, channel, coalesce(airline_sentiment = sentiment_gold, false)::BIGINT AS correct
FROM feedback
WHERE golden AND sentiment_gold IN ('negative', 'neutral', 'positive')
