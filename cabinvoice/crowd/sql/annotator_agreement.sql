WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY airline, tweet_id) AS m,
           count(*) OVER (PARTITION BY airline, tweet_id, answer) AS alike_on_tweet
    FROM (${votes})
    QUALIFY m > 1
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY airline) AS n,
           count(*) OVER (PARTITION BY airline, answer) AS alike_overall
    FROM kept
)
SELECT airline, count(DISTINCT tweet_id) AS tweets, n AS votes,
       round(1 - (n - 1) * sum((m - alike_on_tweet) / (m - 1))
                 / nullif(sum(n - alike_overall), 0), 9) AS alpha
FROM counted
GROUP BY airline, n
