SELECT avg(correct) AS accuracy FROM (${match_flag})
