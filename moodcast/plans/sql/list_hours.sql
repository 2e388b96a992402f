-- Indexed hours in time order with their current labels.
WITH cur AS (
  SELECT ts, date_range, row_number() OVER (PARTITION BY ts ORDER BY written_at DESC, date_range DESC) AS rn
  FROM bucket_index)
SELECT ts, date_range FROM cur WHERE rn = 1 ORDER BY ts
