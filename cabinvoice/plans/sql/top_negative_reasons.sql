SELECT * EXCLUDE (rank) FROM (${ranked_reasons}) ORDER BY airline NULLS LAST, rank, negativereason
