WITH complaints AS (${filter_equals})
FROM (${country_report})
ORDER BY complaint_count DESC, country
