SELECT row_id,
       regexp_matches(lower(coalesce(text, '')), array_to_string(${negative_phrases}, '|'))
           AS has_negative,
       regexp_matches(lower(coalesce(text, '')), array_to_string(${positive_phrases}, '|'))
           AS has_positive
FROM gold
