SELECT row_id,
       (row_number() OVER (ORDER BY row_id) - 1) // 20 + 1 AS page,
       (row_number() OVER (ORDER BY row_id) - 1) % 20 + 1 AS position,
       ceil(count(*) OVER () / 20)::BIGINT AS total_pages,
       text AS tweet_text, sentiment_analysis AS predicted_sentiment,
       airline_sentiment_gold AS actual_sentiment, accuracy_score AS correct
FROM (${score_and_store})
