WITH RECURSIVE links AS (
    SELECT unnest([worker_a, worker_b]) AS worker_id, unnest([worker_b, worker_a]) AS partner
    FROM (${annotator_pair_agreement})
    WHERE shared >= 20 AND 100 * agreeing >= 95 * shared
),
reach (worker_id, reached) AS (
    SELECT worker_id, worker_id FROM links
    UNION
    SELECT reach.worker_id, partner FROM reach JOIN links ON links.worker_id = reached
)
SELECT worker_id, min(reached) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.worker_id = reach.worker_id) AS links
FROM reach
GROUP BY worker_id
