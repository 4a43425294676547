SELECT worker_id, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, worker_id NULLS LAST) AS position
FROM feedback
GROUP BY worker_id
