SELECT *, row_number() OVER (ORDER BY correct DESC, band) = 1 AS best
FROM (
    SELECT band::INTEGER AS band,
           count(*) FILTER (100 * abs(score) <= band * hits) AS neutral_count,
           count(*) FILTER (
               airline_sentiment_gold = if(100 * abs(score) <= band * hits, 'neutral', sentiment)
           ) AS correct,
           correct / nullif(count(row_id), 0) AS accuracy
    FROM range(101) AS bands (band)
    LEFT JOIN (${scored_gold}) ON true
    GROUP BY bands.band
)
