SELECT negativereason, count(negativereason) AS count
FROM feedback
GROUP BY ALL
HAVING count > 0
ORDER BY count DESC, negativereason
