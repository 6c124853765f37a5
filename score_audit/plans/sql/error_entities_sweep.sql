-- (threshold, kind, user) for every user with an FP or FN row at each default-grid threshold.
WITH g AS (SELECT DISTINCT threshold FROM threshold_grid WHERE grid_name = 'default'),
p AS (SELECT g.threshold, payments.user_id, payments.label, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= g.threshold THEN 1 ELSE 0 END AS pred FROM g JOIN payments ON true),
c AS (SELECT threshold, user_id, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p)
SELECT DISTINCT threshold, k AS classification_type, user_id FROM c WHERE k IN ('FP', 'FN') AND user_id IS NOT NULL
