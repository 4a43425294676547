WITH tweets AS (SELECT text FROM gold UNION SELECT text FROM feedback),
words AS (SELECT DISTINCT unnest(tokens) AS word FROM (${tokenized_tweets}))
SELECT word, lemma, pos, score::DOUBLE AS score FROM words LEFT JOIN (${known_words}) USING (word)
