-- Accuracy against the majority-class share of each model's rows.
WITH l AS (SELECT model_tag, label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS hits
           FROM eval_scores GROUP BY model_tag, label)
SELECT model_tag, sum(n)::BIGINT AS rows, sum(hits)::DOUBLE / sum(n) AS accuracy, max(n)::DOUBLE / sum(n) AS majority_share,
       sum(hits)::DOUBLE / sum(n) - max(n)::DOUBLE / sum(n) AS lift
FROM l GROUP BY model_tag
