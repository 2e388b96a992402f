-- Recall per stored model and true class.
SELECT model_tag, label, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS hits,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS recall
FROM eval_scores GROUP BY model_tag, label
