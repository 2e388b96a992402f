-- Every published post with its sentiment label.
SELECT ts, tweet, CASE WHEN prediction = 0 THEN 'Negative' ELSE 'Positive' END AS sentiment FROM published_posts
