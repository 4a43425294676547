-- A relation `tweets` with all the evidence in its `text`, and the label of words and phrases.
WITH tokenized AS (${tokenized_tweets}),
occurrences AS (
    SELECT cleaned, unnest(tokens) AS word FROM (SELECT DISTINCT cleaned, tokens FROM tokenized)
),
words AS (SELECT DISTINCT word FROM occurrences),
sums AS (
    SELECT cleaned, sum(score) AS summed, count(*) AS counted
    FROM occurrences JOIN (${known_words}) USING (word)
    GROUP BY cleaned
)
SELECT tokenized.*,
       coalesce(summed, 0) AS word_score,
       coalesce(counted, 0) AS word_hits,
       regexp_matches(cleaned, array_to_string(${negative_phrases}, '|'))::BIGINT AS bad_phrase,
       regexp_matches(cleaned, array_to_string(${positive_phrases}, '|'))::BIGINT AS good_phrase,
       len(list_filter(['❤️', '☺️', '👍'], lambda symbol: contains(text, symbol))) AS good_emoji,
       len(list_filter(['😞', '😡', '😢', '😭', '😩'], lambda symbol: contains(text, symbol)))
           AS bad_emoji,
       word_score + good_phrase - bad_phrase AS score,
       word_hits + good_phrase + bad_phrase AS hits,
       ['negative', 'neutral', 'positive'][sign(score) + 2] AS sentiment
FROM tokenized
LEFT JOIN sums USING (cleaned)
