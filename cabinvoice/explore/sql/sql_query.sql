SELECT channel, negativereason, count(*) AS count
FROM feedback
WHERE trust BETWEEN 0.8::DOUBLE AND 1 AND negativereason IS NOT NULL
GROUP BY channel, negativereason
QUALIFY rank() OVER (PARTITION BY channel ORDER BY count(*) DESC) <= 3
