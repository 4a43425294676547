FROM (${group_count}) WHERE airline_sentiment = 'negative' ORDER BY count DESC, airline NULLS LAST
