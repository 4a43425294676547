SELECT *, count(*) OVER (PARTITION BY judgement_id) AS copies
FROM feedback
QUALIFY row_number() OVER (PARTITION BY judgement_id) = 1
