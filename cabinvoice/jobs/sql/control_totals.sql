-- The control figures of a dashboard refresh, given a feedback table with all exports loaded.
SELECT name, row_count, if(is_summed, coalesce(total, 0), NULL)::BIGINT AS total
FROM (
    SELECT 'feedback', count(*), false, NULL FROM feedback
    UNION ALL SELECT 'trust_by_channel', count(*), false, NULL FROM (${trust_by_channel})
    UNION ALL SELECT 'trust_by_airline', count(*), false, NULL FROM (${trust_by_airline})
    UNION ALL SELECT 'sentiment_results', count(*), true, sum(accuracy_score)
              FROM (${score_and_store})
    UNION ALL SELECT 'delays_by_airline', count(*), true, sum(count) FROM (${delays_by_airline})
    UNION ALL SELECT 'delays_by_location', count(*), true, sum(count) FROM (${delays_by_location})
    UNION ALL SELECT 'delays_total', count(*), true, sum(total_delays) FROM (${delays_total})
    UNION ALL SELECT 'top_negative_reasons', count(*), true, sum(reason_count)
              FROM (${top_negative_reasons})
    UNION ALL SELECT 'country_complaints', count(*), true, sum(complaint_count)
              FROM (${country_complaints})
    UNION ALL SELECT 'negatives_by_airline', count(*), true, sum(count)
              FROM (${negatives_by_airline})
    UNION ALL SELECT 'sentiment_distribution', count(*), true, sum(negative)
              FROM (${sentiment_distribution})
    UNION ALL SELECT 'top_complaint_countries', count(*), true, sum(complaints_count)
              FROM (${top_complaint_countries})
    UNION ALL SELECT 'reason_distribution', count(*), true, sum(count) FROM (${reason_distribution})
    UNION ALL SELECT 'sentiment_results_page', count(*), true, sum(correct)
              FROM (${sentiment_results_page})
    UNION ALL SELECT 'overall_accuracy', count(*), true, sum(correct_count)
              FROM (${overall_accuracy})
) AS outputs (name, row_count, is_summed, total)
