WITH RECURSIVE tweets AS (SELECT DISTINCT text FROM feedback),
links AS (SELECT md5(text) AS id, unnest(list_distinct(tokens)) AS word FROM (${tokenized_tweets})),
words AS (SELECT word, count(*) AS texts FROM links GROUP BY word),
spread (step, word, texts, known, value) AS (
    SELECT 0, word, texts, score::DOUBLE, coalesce(score::DOUBLE, 0)
    FROM words LEFT JOIN (${known_words}) USING (word)
    UNION ALL
    SELECT step + 1, word, texts, known, coalesce(known, avg(text_value))
    FROM (
        SELECT *, avg(value) OVER (PARTITION BY id) AS text_value
        FROM spread JOIN links USING (word)
        WHERE step < 5
    )
    GROUP BY step, word, texts, known
)
SELECT word, texts, round(value, 12) AS polarity FROM spread WHERE step = 5 AND known IS NULL
