SELECT channel, least(floor(10 * trust), 9)::INTEGER AS trust_band, count(*) AS tests,
       count(*) FILTER (airline_sentiment = sentiment_gold) AS correct,
       correct / tests AS accuracy, avg(trust) AS mean_trust
FROM (${graded_judgements})
WHERE is_test AND trust BETWEEN 0 AND 1
GROUP BY channel, trust_band
