-- Positive and negative published posts per hour and keyword, zero rows included.
WITH k AS (SELECT term AS keyword FROM watch_terms WHERE kind = 'keyword'),
     h AS (SELECT DISTINCT ts FROM published_posts)
SELECT h.ts, k.keyword,
       (SELECT count(*) FROM published_posts p WHERE p.ts = h.ts AND p.prediction <> 0 AND contains(lower(p.tweet), k.keyword)) AS positive,
       (SELECT count(*) FROM published_posts p WHERE p.ts = h.ts AND p.prediction = 0 AND contains(lower(p.tweet), k.keyword)) AS negative
FROM h CROSS JOIN k
