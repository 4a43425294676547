SELECT country, trim(country, ' ') AS trimmed, count(*) AS count FROM feedback GROUP BY country
