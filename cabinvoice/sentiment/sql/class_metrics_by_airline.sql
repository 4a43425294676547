SELECT airline, label,
       count(*) FILTER (airline_sentiment_gold = label) AS support,
       count(*) FILTER (sentiment = label) AS predicted,
       count(*) FILTER (sentiment = label AND airline_sentiment_gold = label) AS correct,
       correct / nullif(predicted, 0) AS precision,
       correct / nullif(support, 0) AS recall,
       2 * correct / nullif(support + predicted, 0) AS f1
FROM (SELECT *, unnest(['negative', 'neutral', 'positive']) AS label FROM (${scored_gold}))
WHERE airline_sentiment_gold IN ('negative', 'neutral', 'positive')
GROUP BY airline, label
