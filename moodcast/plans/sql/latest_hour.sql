-- The newest indexed hour with its current label.
WITH cur AS (
  SELECT ts, date_range, row_number() OVER (PARTITION BY ts ORDER BY written_at DESC, date_range DESC) AS rn
  FROM bucket_index)
SELECT ts, date_range FROM cur WHERE rn = 1 AND ts = (SELECT max(ts) FROM bucket_index)
