-- Keyed hourly keyword counts copied to their own and the next two hours.
WITH v AS (
  SELECT k.term AS keyword, p.ts, count(*) AS value
  FROM published_posts p JOIN watch_terms k ON k.kind = 'keyword' AND contains(lower(p.tweet), k.term)
  GROUP BY 1, 2)
SELECT keyword, ts + i * 3600 AS ts, value FROM v, range(0, 3) r(i)
