-- The country report over a relation `complaints` (country, negativereason).
SELECT trim(spelling.country, ' ') AS country,
       complaint_count,
       -- Hundredths of a percent, rounded half up in whole numbers.
       ((20000 * complaint_count // sum(complaint_count) OVER () + 1) // 2) / 100
           AS percentage_of_total,
       coalesce((
           SELECT negativereason
           FROM complaints
           WHERE country = trim(spelling.country, ' ') AND country <> 'unknown'
           GROUP BY negativereason
           ORDER BY count(*) DESC, negativereason NULLS LAST
           LIMIT 1
       ), 'N/A') AS top_complaint_reason
FROM (SELECT country, count(*) AS complaint_count FROM complaints GROUP BY ALL) AS spelling
WHERE spelling.country NOT IN ('unknown', 'country')
