SELECT judgement_id,
       list_filter([
           if(length(airline) > 50, 'airline', NULL),
           if(airline_sentiment NOT IN ('negative', 'neutral', 'positive'),
              'airline_sentiment', NULL),
           if(length(channel) > 50, 'channel', NULL),
           if(length(country) > 3, 'country', NULL),
           if(length(negativereason) > 100, 'negativereason', NULL),
           if(length(negativereason_gold) > 100, 'negativereason_gold', NULL),
           if(length(sentiment_gold) > 50, 'sentiment_gold', NULL),
           if(trust NOT BETWEEN 0 AND 1, 'trust', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns
FROM feedback
WHERE len(failed_columns) > 0
