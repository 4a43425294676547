-- The words that mark a tweet as being about a delay.
['delay', 'delayed', 'waiting', 'postponed', 'canceled', 'late', 'rescheduled', 'held', 'deferred']
