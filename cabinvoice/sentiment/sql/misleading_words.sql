WITH taken AS (
    FROM (${scored_gold}) WHERE airline_sentiment_gold IN ('negative', 'neutral', 'positive')
),
uses AS (
    SELECT row_id, actual, whole, word, count(*) AS times
    FROM (
        SELECT row_id, score AS whole, unnest(tokens) AS word,
               list_position(['negative', 'neutral', 'positive'], airline_sentiment_gold) - 2
                   AS actual
        FROM taken
    )
    GROUP BY ALL
),
words AS (SELECT DISTINCT word FROM uses)
SELECT word, score::DOUBLE AS score, count(*) AS row_count,
       count(*) FILTER (sign(whole) <> actual AND sign(whole - times * score) = actual)
           AS corrected,
       count(*) FILTER (sign(whole) = actual AND sign(whole - times * score) <> actual) AS spoiled,
       corrected - spoiled AS net_gain
FROM uses
JOIN (${known_words}) AS known USING (word)
WHERE known.score <> 0
GROUP BY word, known.score
