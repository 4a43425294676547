SELECT country, avg(trust) FILTER (isfinite(trust)) AS mean_trust FROM feedback GROUP BY country
