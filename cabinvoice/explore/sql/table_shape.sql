SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE feedback)) AS column_count
FROM feedback
