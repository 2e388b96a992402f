-- One index entry per published hour with its bucket name and one-hour range labels.
WITH h AS (SELECT DISTINCT ts FROM published_posts),
     l AS (SELECT ts,
                  strftime(make_timestamp(ts * 1000000), '%d-%b-%Y %I:%M%p') AS lo,
                  strftime(make_timestamp((ts + 3600) * 1000000), '%d-%b-%Y %I:%M%p') AS hi
           FROM h)
SELECT ts, 'topic_sentiment.txt-' || ts AS file, lo || ' - ' || hi AS date_range, lo AS drange_low, hi AS drange_top FROM l
