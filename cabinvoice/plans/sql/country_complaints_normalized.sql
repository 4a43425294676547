WITH complaints AS (SELECT trim(country, ' ') AS country, negativereason FROM (${filter_equals}))
FROM (${country_report})
ORDER BY complaint_count DESC, country
