SELECT *, count / sum(count) OVER (PARTITION BY airline) AS airline_share
FROM (
    SELECT airline, country, count(*) AS count
    FROM feedback
    WHERE airline_sentiment = 'negative' AND regexp_matches(text, '[bB][aA][gG]')
    GROUP BY ALL
)
QUALIFY count >= 2
