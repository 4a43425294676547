-- The phrases that signal a complaint.
['angry', 'delay', 'fail', 'frustrated', 'help', 'horrible service', 'long', 'lost luggage',
 'no response', 'not happy', 'on hold', 'reevaluate', 'seriously doubt', 'still', 'waiting',
 'worst experience']
