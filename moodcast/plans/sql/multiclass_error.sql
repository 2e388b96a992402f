-- Test error of the three-class model.
SELECT count(*) AS rows,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prediction <> label))::DOUBLE / count(*) END AS test_error
FROM eval_scores WHERE model_tag = 'tree_polarity'
