-- Posts, positive share and busiest hour of each keyword per date in New York.
WITH hours AS (
    SELECT k.term AS keyword, p.ts,
           count(*) FILTER (contains(lower(p.tweet), k.term)) AS posts,
           count(*) FILTER (contains(lower(p.tweet), k.term) AND p.prediction <> 0) AS positive
    FROM published_posts p JOIN watch_terms k ON k.kind = 'keyword'
    GROUP BY k.term, p.ts
), dated AS (
    SELECT *, to_timestamp(ts) AT TIME ZONE 'America/New_York' AS local_start FROM hours
)
SELECT CAST(local_start AS DATE) AS day, keyword, CAST(sum(posts) AS BIGINT) AS posts,
       sum(positive) / nullif(sum(posts), 0) AS positive_share,
       CASE WHEN sum(posts) > 0 THEN first(strftime(local_start, '%d-%b-%Y %I:%M%p') ORDER BY posts DESC, ts) END AS peak_hour,
       max(posts) AS peak_posts
FROM dated
GROUP BY CAST(local_start AS DATE), keyword
