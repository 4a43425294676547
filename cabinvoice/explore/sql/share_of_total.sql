SELECT *, ((20000 * count // total + 1) // 2) / 100 AS percentage_of_total
FROM (
    SELECT channel, count(*) AS count, (SELECT count(*) FROM feedback) AS total
    FROM feedback
    GROUP BY channel
)
