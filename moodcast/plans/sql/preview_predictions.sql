-- The five stored predictions with the smallest score_id of each model.
SELECT score_id, model_tag, label, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY model_tag ORDER BY score_id) AS rn FROM eval_scores) WHERE rn <= 5
