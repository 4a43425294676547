SELECT tweet_id, sum(count(*)) OVER tweet::BIGINT AS votes, answer AS label,
       sum(weight) / nullif(sum(sum(weight)) OVER tweet, 0) AS confidence
FROM (${votes})
GROUP BY tweet_id, answer
WINDOW tweet AS (PARTITION BY tweet_id)
QUALIFY row_number() OVER (tweet ORDER BY sum(weight) DESC, count(*) DESC, answer) = 1
