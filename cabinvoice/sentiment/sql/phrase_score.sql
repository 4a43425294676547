SELECT row_id, bad_phrase = 1 AS has_negative, good_phrase = 1 AS has_positive,
       good_phrase - bad_phrase AS score, good_phrase + bad_phrase AS hits
FROM (${scored_gold})
