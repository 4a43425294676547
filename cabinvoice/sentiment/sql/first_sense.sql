SELECT lemma, pos, sense_no,
       (pos_score::DECIMAL(18, 6) - neg_score::DECIMAL(18, 6))::DOUBLE AS score
FROM senses
QUALIFY row_number() OVER (PARTITION BY lemma, pos ORDER BY sense_no) = 1
