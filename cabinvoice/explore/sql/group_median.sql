SELECT airline, median(trust) AS median_trust FROM feedback WHERE isfinite(trust) GROUP BY airline
