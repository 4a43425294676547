WITH tweets AS (
    SELECT DISTINCT negativereason, text
    FROM feedback
    WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL AND text IS NOT NULL
),
counts AS (
    SELECT negativereason, word, count(*) AS documents
    FROM (SELECT negativereason, unnest(list_distinct(tokens)) AS word FROM (${tokenized_tweets}))
    GROUP BY ALL
),
shares AS (
    SELECT *, documents / size AS p,
           sum(documents) OVER (PARTITION BY word) / (SELECT count(*) FROM tweets) AS q
    FROM counts
    JOIN (SELECT negativereason, count(*) AS size FROM tweets GROUP BY ALL) USING (negativereason)
)
SELECT negativereason, word,
       row_number() OVER (PARTITION BY negativereason ORDER BY p * ln(p / q) DESC, word) AS rank,
       documents, p * ln(p / q) AS weight
FROM shares
WHERE p > q
QUALIFY rank <= 10
