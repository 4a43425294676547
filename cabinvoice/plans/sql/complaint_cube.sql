SELECT grouping(airline) = 0 AS by_airline,
       grouping(country) = 0 AS by_country,
       grouping(negativereason) = 0 AS by_reason,
       airline, country, negativereason,
       count(*) AS complaints,
       count(DISTINCT tweet_id) AS tweets
FROM feedback
WHERE airline_sentiment = 'negative'
GROUP BY CUBE (airline, country, negativereason)
HAVING complaints > 0
