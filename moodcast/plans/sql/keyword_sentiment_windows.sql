-- Keyword tallies over three-hour windows sliding by one hour over published hours.
WITH k AS (SELECT term AS keyword FROM watch_terms WHERE kind = 'keyword'),
     w AS (SELECT DISTINCT ts - o * 3600 AS window_start FROM published_posts, range(0, 3) r(o))
SELECT w.window_start, w.window_start + 10800 AS window_end, k.keyword,
       (SELECT count(*) FROM published_posts p WHERE p.ts >= w.window_start AND p.ts < w.window_start + 10800
          AND p.prediction <> 0 AND contains(lower(p.tweet), k.keyword)) AS positive,
       (SELECT count(*) FROM published_posts p WHERE p.ts >= w.window_start AND p.ts < w.window_start + 10800
          AND p.prediction = 0 AND contains(lower(p.tweet), k.keyword)) AS negative
FROM w CROSS JOIN k
