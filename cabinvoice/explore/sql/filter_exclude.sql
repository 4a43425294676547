SELECT judgement_id, country FROM feedback WHERE country NOT IN ('unknown', 'country')
