-- Current stored entries merged with entries built for published hours since 1773090000; new wins.
WITH cur AS (
  SELECT ts, file, date_range, drange_low, drange_top,
         row_number() OVER (PARTITION BY ts ORDER BY written_at DESC, date_range DESC) AS rn
  FROM bucket_index),
new AS (
  SELECT ts, 'topic_sentiment.txt-' || ts AS file,
         strftime(make_timestamp(ts * 1000000), '%d-%b-%Y %I:%M%p') AS lo,
         strftime(make_timestamp((ts + 3600) * 1000000), '%d-%b-%Y %I:%M%p') AS hi
  FROM (SELECT DISTINCT ts FROM published_posts WHERE ts >= 1773090000))
SELECT ts, file, date_range, drange_low, drange_top FROM cur WHERE rn = 1 AND ts NOT IN (SELECT ts FROM new)
UNION ALL
SELECT ts, file, lo || ' - ' || hi, lo, hi FROM new
