SELECT 'sentiment' AS dataset, row_number() OVER (ORDER BY count DESC, airline) AS position,
       airline AS label, count::DOUBLE AS value,
       to_json({airline: airline, sentiment: airline_sentiment, count: count})::VARCHAR AS record
FROM (${negatives_by_airline})
UNION ALL
SELECT 'avg_trust', row_number() OVER (ORDER BY round(avg_trust, 9) DESC NULLS FIRST, airline),
       airline, avg_trust, to_json({airline: airline, avg_trust: avg_trust})::VARCHAR
FROM (${trust_by_airline})
UNION ALL
SELECT 'country', row_number() OVER (ORDER BY complaints_count DESC, country),
       country, complaints_count, to_json({country: country, count: complaints_count})::VARCHAR
FROM (${top_complaint_countries})
UNION ALL
SELECT 'negative_reason', row_number() OVER (ORDER BY count DESC, negativereason),
       negativereason, count, to_json({reason: negativereason, count: count})::VARCHAR
FROM (${reason_distribution})
