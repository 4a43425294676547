SELECT * FROM gold ORDER BY row_id LIMIT 20 OFFSET 20
