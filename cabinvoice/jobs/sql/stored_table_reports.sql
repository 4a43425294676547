WITH delayed AS (
    FROM feedback WHERE regexp_matches(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'delay|waiting|postponed|cancell?ed|late|rescheduled|held|deferred')
)
SELECT 'delays_total' AS report, 1::BIGINT AS position, NULL::VARCHAR AS label,
    NULL::VARCHAR AS detail, count(*)::DOUBLE AS value, NULL::DOUBLE AS second_value
FROM delayed
UNION ALL
SELECT 'delays_by_airline', row_number() OVER (ORDER BY count(*) DESC, airline),
    airline, NULL, count(*), NULL
FROM delayed GROUP BY airline
UNION ALL
SELECT 'delays_by_location', row_number() OVER (ORDER BY count(*) DESC, country),
    country, NULL, count(*), NULL
FROM delayed GROUP BY country
UNION ALL
SELECT 'top_negative_reasons', row_number() OVER (ORDER BY airline, -reason_count, negativereason),
    airline, negativereason, reason_count, NULL
FROM (${top_negative_reasons})
UNION ALL
SELECT 'country_complaints', row_number() OVER (ORDER BY complaint_count DESC, country),
    country, top_complaint_reason, complaint_count, percentage_of_total
FROM (${country_complaints})
UNION ALL
SELECT 'trust_by_channel', row_number() OVER (ORDER BY channel),
    channel, NULL, mean_trust_score, median_trust_score
FROM (${trust_by_channel})
UNION ALL
SELECT 'negatives_by_airline', row_number() OVER (ORDER BY "count" DESC, airline),
    airline, airline_sentiment, "count", NULL
FROM (${negatives_by_airline})
UNION ALL
SELECT 'trust_by_airline', row_number() OVER (ORDER BY round(avg_trust, 9) DESC NULLS FIRST, airline),
    airline, NULL, avg_trust, NULL
FROM (${trust_by_airline})
UNION ALL
SELECT 'top_complaint_countries', row_number() OVER (ORDER BY complaints_count DESC, country),
    country, NULL, complaints_count, NULL
FROM (${top_complaint_countries})
UNION ALL
SELECT 'reason_distribution', row_number() OVER (ORDER BY "count" DESC, negativereason),
    negativereason, NULL, "count", NULL
FROM (${reason_distribution})
