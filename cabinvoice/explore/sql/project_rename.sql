SELECT judgement_id, country AS location, trust AS trust_score, text AS tweet_text FROM feedback
