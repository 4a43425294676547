SELECT judgement_id, text FROM (${flagged_feedback}) WHERE is_delay
