-- Held-out accuracy per stored model.
SELECT model_tag, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS accuracy
FROM eval_scores GROUP BY model_tag
