-- Each airline's five commonest reasons for complaint, with ties and with their rank.
SELECT *, rank() OVER (PARTITION BY airline ORDER BY reason_count DESC) AS rank
FROM (
    SELECT airline, negativereason, count(*) FILTER (airline_sentiment = 'negative') AS reason_count
    FROM feedback
    GROUP BY ALL
)
WHERE reason_count > 0 AND negativereason IS NOT NULL
QUALIFY rank <= 5
