-- Exact ROC area per binary model: share of (positive, negative) pairs ranked right, ties half.
WITH s AS (
  SELECT model_tag, label, coalesce(probability[2], raw_prediction[2]) AS score
  FROM eval_scores
  WHERE model_tag IN (SELECT model_tag FROM eval_scores GROUP BY model_tag HAVING bool_and(label IN (0, 1)))),
c AS (SELECT model_tag, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model_tag, score),
r AS (SELECT model_tag, score, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY model_tag ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT model_tag, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * below + pos * neg * 0.5)::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM r GROUP BY model_tag
