-- Current index entries (latest written, ties by greatest label) of hours with published rows.
WITH cur AS (
  SELECT ts, file, date_range, drange_low, drange_top,
         row_number() OVER (PARTITION BY ts ORDER BY written_at DESC, date_range DESC) AS rn
  FROM bucket_index)
SELECT ts, file, date_range, drange_low, drange_top FROM cur
WHERE rn = 1 AND ts IN (SELECT ts FROM published_posts)
