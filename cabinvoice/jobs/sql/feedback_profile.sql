SELECT column_name, count(cell.name) AS row_count, count(cell.name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS empty_count,
       if(column_type = 'VARCHAR', max(length(value)), NULL) AS max_length
FROM (DESCRIBE feedback)
LEFT JOIN (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feedback)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
) AS cell ON cell.name = column_name
GROUP BY column_name, column_type
