SELECT * REPLACE (coalesce(negativereason, 'N/A') AS negativereason) FROM (${filter_equals})
