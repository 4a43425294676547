SELECT count(*) AS total_complaints FROM (${filter_equals})
