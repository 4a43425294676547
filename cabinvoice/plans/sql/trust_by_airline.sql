SELECT airline, avg(trust) FILTER (isfinite(trust)) AS avg_trust
FROM feedback
GROUP BY ALL
ORDER BY round(avg_trust, 9) DESC NULLS FIRST, airline NULLS LAST
