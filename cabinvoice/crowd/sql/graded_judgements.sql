-- Each judgement once, with whether it is a test.
SELECT DISTINCT *, golden AND sentiment_gold IN ('negative', 'neutral', 'positive') AS is_test
FROM feedback
