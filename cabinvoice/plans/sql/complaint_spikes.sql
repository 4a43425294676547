WITH taken AS (
    SELECT airline, make_timestamp(epoch_us(tweet_created))::DATE AS day, tweet_id, negativereason
    FROM feedback
    WHERE airline_sentiment = 'negative'
      AND airline IS NOT NULL AND tweet_id IS NOT NULL AND tweet_created IS NOT NULL
),
days AS (SELECT airline, day, count(DISTINCT tweet_id) AS complaints FROM taken GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(complaints), 0) / 7
        FROM days AS earlier
        WHERE earlier.airline = days.airline AND days.day - earlier.day BETWEEN 1 AND 7
    ) AS baseline
    FROM days
)
SELECT *, (
    SELECT negativereason
    FROM taken
    WHERE airline = compared.airline AND day = compared.day AND negativereason IS NOT NULL
    GROUP BY negativereason
    ORDER BY count(DISTINCT tweet_id) DESC, negativereason
    LIMIT 1
) AS top_reason
FROM compared
WHERE complaints >= 5 AND complaints > 2 * baseline AND day >= (SELECT min(day) + 7 FROM days)
