SELECT airline,
       count(*) FILTER (airline_sentiment = 'negative') AS negative,
       count(*) FILTER (airline_sentiment = 'neutral') AS neutral,
       count(*) FILTER (airline_sentiment = 'positive') AS positive
FROM feedback
GROUP BY airline
