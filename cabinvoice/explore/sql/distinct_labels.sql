SELECT airline, row_number() OVER (ORDER BY min(place)) AS position
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, airline) AS place FROM (${group_count}))
GROUP BY airline
