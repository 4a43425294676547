SELECT channel, count(*) AS judgements, q1, q3, round(stddev_samp(trust), 9) AS stddev,
       count(*) FILTER (q1 - trust > 1.5 * (q3 - q1) + 1e-9 OR trust - q3 > 1.5 * (q3 - q1) + 1e-9)
           AS outliers
FROM (
    SELECT *,
           quantile_cont(trust, 0.25) OVER (PARTITION BY channel) AS q1,
           quantile_cont(trust, 0.75) OVER (PARTITION BY channel) AS q3
    FROM (${filter_not_null})
)
GROUP BY channel, q1, q3
