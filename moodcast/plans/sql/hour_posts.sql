-- Published posts of the hour starting 2026-03-09 21:00 UTC.
SELECT ts, tweet, prediction FROM published_posts WHERE ts = 1773090000
