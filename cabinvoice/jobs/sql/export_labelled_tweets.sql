WITH facts AS (
    SELECT tweet_id,
        arg_min_null(airline, judgement_id) AS airline, arg_min_null(text, judgement_id) AS text,
        arg_max(sentiment_gold, judgement_id)
            FILTER (golden AND sentiment_gold IN ('negative', 'neutral', 'positive')) AS known
    FROM feedback GROUP BY tweet_id
), missing(words) AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']
)
SELECT tweet_id,
    if(list_contains(words, airline), NULL, airline) AS airline,
    if(list_contains(words, text), NULL, text) AS text,
    coalesce(known, label) AS airline_sentiment_gold,
    if(known IS NULL, 'crowd', 'known') AS label_source
FROM (${tweet_consensus}) JOIN facts USING (tweet_id), missing
