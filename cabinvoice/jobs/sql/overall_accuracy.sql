SELECT count(*) AS row_count,
       count(*) FILTER (accuracy_score = 1) AS correct_count,
       round_even(10000 * correct_count / greatest(row_count, 1), 0) / 100 AS overall_accuracy,
       printf('%.2f%%', overall_accuracy) AS accuracy_text
FROM (${score_and_store})
