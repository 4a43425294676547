SELECT channel, round_even(10000 * sum(correct) / count(*), 0) / 100 AS percent_correct
FROM (${match_flag})
GROUP BY channel
