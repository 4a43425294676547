SELECT * FROM gold_updates
