SELECT country, count(*) AS judgements,
       nullif(count(*) FILTER (golden AND sentiment_gold IN ('negative', 'neutral', 'positive')), 0)
           AS tests
FROM feedback
WHERE country IS NOT NULL
GROUP BY country
