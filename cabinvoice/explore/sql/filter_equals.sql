SELECT judgement_id, airline, country, negativereason
FROM feedback
WHERE airline_sentiment = 'negative'
