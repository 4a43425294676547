SELECT *, rank() OVER (PARTITION BY airline ORDER BY count DESC) AS rank
FROM (SELECT airline, country, count(*) AS count FROM (${filter_equals}) GROUP BY ALL)
QUALIFY rank <= 5
