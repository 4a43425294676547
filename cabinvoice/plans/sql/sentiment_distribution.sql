SELECT airline, count AS negative, 0::BIGINT AS neutral,
       row_number() OVER (ORDER BY count DESC, airline NULLS LAST) AS position
FROM (${negatives_by_airline})
