-- Share of wrong predictions per stored model.
SELECT model_tag, count(*) AS rows, count(*) FILTER (WHERE prediction <> label) AS wrong,
       (count(*) FILTER (WHERE prediction <> label))::DOUBLE / count(*) AS error_rate
FROM eval_scores GROUP BY model_tag
