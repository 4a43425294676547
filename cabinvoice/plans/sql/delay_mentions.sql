SELECT judgement_id, airline, country, text,
       list_sort(list_filter(${delay_keywords}, lambda word: contains(lower(text), word)))
           AS keywords
FROM (${flagged_feedback})
WHERE is_delay
