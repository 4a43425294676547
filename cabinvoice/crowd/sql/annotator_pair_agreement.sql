WITH kept AS (FROM (${votes}) WHERE NOT golden)
SELECT * EXCLUDE (e), (shared * agreeing - e) / nullif(shared * shared - e, 0) AS kappa
FROM (
    SELECT a.worker_id AS worker_a, b.worker_id AS worker_b, count(*) AS shared,
           count(*) FILTER (a.answer = b.answer) AS agreeing,
           count_if(a.answer = 'negative') * count_if(b.answer = 'negative')
           + count_if(a.answer = 'neutral') * count_if(b.answer = 'neutral')
           + count_if(a.answer = 'positive') * count_if(b.answer = 'positive') AS e
    FROM kept AS a
    JOIN kept AS b ON a.tweet_id = b.tweet_id AND a.worker_id < b.worker_id
    GROUP BY ALL
)
