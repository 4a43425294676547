SELECT row_id, word_score::DOUBLE AS score, word_hits AS hits FROM (${scored_gold})
