SELECT judgement_id, channel, trust FROM feedback WHERE channel IS NOT NULL AND isfinite(trust)
