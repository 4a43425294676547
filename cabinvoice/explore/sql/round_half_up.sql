SELECT round(if(isfinite(trust), trust, NULL)::DECIMAL(38, 10), 2)::DOUBLE AS trust,
       count(*) AS count
FROM feedback
GROUP BY 1
