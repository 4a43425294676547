WITH moments AS (
    SELECT worker_id, judged_at, count(DISTINCT judgement_id) AS judgements
    FROM feedback
    WHERE worker_id IS NOT NULL AND judged_at IS NOT NULL
    GROUP BY ALL
),
paused AS (
    SELECT *, epoch_us(judged_at) - lag(epoch_us(judged_at)) OVER in_time > 1800e6 AS opens
    FROM moments
    WINDOW in_time AS (PARTITION BY worker_id ORDER BY judged_at)
)
SELECT worker_id, min(judged_at) AS session_start, max(judged_at) AS session_end,
       sum(judgements)::BIGINT AS judgements,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 / nullif(sum(judgements) - 1, 0)
           AS mean_gap_seconds
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY worker_id ORDER BY judged_at) AS number
    FROM paused
)
GROUP BY worker_id, number
