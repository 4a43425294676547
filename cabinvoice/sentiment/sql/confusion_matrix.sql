SELECT *, count / sum(count) OVER (PARTITION BY actual_sentiment) AS share_of_actual
FROM (
    SELECT airline_sentiment_gold AS actual_sentiment, sentiment AS predicted_sentiment,
           count(*) AS count
    FROM (${scored_gold})
    GROUP BY ALL
)
