WITH tweets AS (SELECT DISTINCT judgement_id, airline_sentiment, text FROM feedback),
uses AS (SELECT judgement_id, airline_sentiment, unnest(tokens) AS word FROM (${tokenized_tweets})),
words AS (SELECT DISTINCT word FROM uses)
SELECT word, count(*) AS occurrences, count(DISTINCT judgement_id) AS judgements,
       count(DISTINCT judgement_id) FILTER (airline_sentiment = 'negative') / judgements
           AS negative_share,
       count(*) / (SELECT count(*) FROM uses) AS token_share
FROM uses
ANTI JOIN (${known_words}) USING (word)
GROUP BY word
