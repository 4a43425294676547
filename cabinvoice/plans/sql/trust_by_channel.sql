SELECT channel,
       round(avg(trust)::DECIMAL(38, 10), 2)::DOUBLE AS mean_trust_score,
       round(median(trust)::DECIMAL(38, 10), 2)::DOUBLE AS median_trust_score
FROM (${filter_not_null})
GROUP BY ALL
ORDER BY ALL
