SELECT row_id, whole::DOUBLE AS score, hits + good_emoji + bad_emoji AS hits,
       ['negative', 'neutral', 'positive'][sign(whole) + 2] AS sentiment,
       sign(whole) <> sign(scored.score) AS changed
FROM (SELECT *, score + good_emoji - bad_emoji AS whole FROM (${scored_gold})) AS scored
