SELECT channel, printf('%.2f%%', percent_correct) AS accuracy_text FROM (${round_half_even})
