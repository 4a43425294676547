SELECT country, count(*) AS complaints_count
FROM (${filter_equals})
GROUP BY ALL
ORDER BY complaints_count DESC, country NULLS LAST
LIMIT 10
