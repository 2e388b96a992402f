-- The keyword tally with positive and negative shares (null when a keyword has no posts).
WITH k AS (SELECT term AS keyword FROM watch_terms WHERE kind = 'keyword'),
     h AS (SELECT DISTINCT ts FROM published_posts),
     t AS (
       SELECT h.ts, k.keyword,
              (SELECT count(*) FROM published_posts p WHERE p.ts = h.ts AND p.prediction <> 0 AND contains(lower(p.tweet), k.keyword)) AS positive,
              (SELECT count(*) FROM published_posts p WHERE p.ts = h.ts AND p.prediction = 0 AND contains(lower(p.tweet), k.keyword)) AS negative
       FROM h CROSS JOIN k)
SELECT ts, keyword, positive, negative,
       CASE WHEN positive + negative > 0 THEN positive::DOUBLE / (positive + negative) END AS positive_share,
       CASE WHEN positive + negative > 0 THEN negative::DOUBLE / (positive + negative) END AS negative_share
FROM t
