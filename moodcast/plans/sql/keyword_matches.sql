-- Published posts with every keyword their lower-cased text holds.
SELECT p.ts, p.tweet, p.prediction, k.term AS keyword
FROM published_posts p JOIN watch_terms k ON k.kind = 'keyword' AND contains(lower(p.tweet), k.term)
