SELECT airline, count(*) AS count
FROM (${flagged_feedback})
WHERE is_delay
GROUP BY airline
ORDER BY count DESC, airline NULLS LAST
