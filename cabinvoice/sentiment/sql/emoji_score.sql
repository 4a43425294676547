SELECT row_id, good_emoji - bad_emoji AS score, good_emoji + bad_emoji AS hits FROM (${scored_gold})
