SELECT airline_sentiment_gold, count(*) AS row_count, sum(accuracy_score)::BIGINT AS correct,
       correct / row_count AS accuracy
FROM (${upsert_sentiment_results})
GROUP BY airline_sentiment_gold
