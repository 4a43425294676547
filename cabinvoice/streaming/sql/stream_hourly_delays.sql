SELECT to_timestamp(floor(epoch(judged_at) / 3600) * 3600) AS hour_start, airline,
       count(*) AS judgements, count(*) FILTER (is_delay) AS delay_mentions
FROM (${flagged_feedback})
WHERE judged_at IS NOT NULL
GROUP BY ALL
