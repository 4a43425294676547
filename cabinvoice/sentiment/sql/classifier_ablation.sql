SELECT w = 1 AS use_words, p = 1 AS use_phrases, e = 1 AS use_emoji,
       count(row_id) AS row_count,
       count(*) FILTER (
           w * word_hits + p * (good_phrase + bad_phrase) + e * (good_emoji + bad_emoji) > 0
       ) AS covered,
       count(*) FILTER (airline_sentiment_gold = ['negative', 'neutral', 'positive'][
           sign(w * word_score + p * (good_phrase - bad_phrase) + e * (good_emoji - bad_emoji)) + 2
       ]) AS correct,
       correct / nullif(row_count, 0) AS accuracy
FROM (VALUES (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, 0, 1), (0, 1, 1), (1, 1, 1))
    AS choices (w, p, e)
LEFT JOIN (${scored_gold}) ON true
GROUP BY w, p, e
