-- Range labels of each published hour under the 12h, 1h and 10m widths.
WITH h AS (SELECT DISTINCT ts FROM published_posts),
     f(freq, width) AS (VALUES ('12h', 43200), ('1h', 3600), ('10m', 600)),
     l AS (SELECT ts, freq,
                  strftime(make_timestamp(ts * 1000000), '%d-%b-%Y %I:%M%p') AS lo,
                  strftime(make_timestamp((ts + width) * 1000000), '%d-%b-%Y %I:%M%p') AS hi
           FROM h CROSS JOIN f)
SELECT ts, freq, lo AS drange_low, hi AS drange_top, lo || ' - ' || hi AS date_range FROM l
