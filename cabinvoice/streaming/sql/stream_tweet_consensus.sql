SELECT * FROM (${tweet_consensus})
