-- Published hours without any index entry, with their row counts.
SELECT ts, count(*) AS rows FROM published_posts WHERE ts NOT IN (SELECT ts FROM bucket_index) GROUP BY ts
