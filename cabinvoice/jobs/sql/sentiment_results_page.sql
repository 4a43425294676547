SELECT * EXCLUDE (page, position, total_pages), total_pages
FROM (${results_page_export})
WHERE page = 1
ORDER BY row_id
