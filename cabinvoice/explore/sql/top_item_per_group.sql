FROM (SELECT country, negativereason, count(*) AS count FROM (${filter_equals}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY count DESC, negativereason) = 1
