SELECT count(*) AS total_delays FROM (${flagged_feedback}) WHERE is_delay
