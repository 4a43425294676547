SELECT airline, airline_sentiment, count(*) AS count FROM feedback GROUP BY ALL
