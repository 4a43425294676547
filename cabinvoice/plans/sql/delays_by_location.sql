SELECT country AS location, count(*) AS count
FROM (${flagged_feedback})
WHERE is_delay
GROUP BY country
ORDER BY count DESC, location NULLS LAST
