SELECT keyword,
       count(text) AS matches,
       count(*) FILTER (list_contains(regexp_split_to_array(text, '[^a-z]'), keyword))
           AS whole_word_matches,
       count(*) FILTER (airline_sentiment = 'negative') AS negative_matches
FROM unnest(${delay_keywords}) AS keywords (keyword)
LEFT JOIN (
    SELECT airline_sentiment,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM feedback
) ON contains(text, keyword)
GROUP BY keyword
