-- The feedback with a flag for the rows that mention a delay.
SELECT *,
       coalesce(regexp_matches(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           array_to_string(${delay_keywords}, '|')), false) AS is_delay
FROM feedback
