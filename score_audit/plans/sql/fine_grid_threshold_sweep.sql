-- Counts, recall and precision at every fine-grid threshold, each threshold checked on its own.
WITH g AS (SELECT DISTINCT threshold FROM threshold_grid WHERE grid_name = 'fine'),
p AS (SELECT g.threshold, payments.label, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= g.threshold THEN 1 ELSE 0 END AS pred FROM g LEFT JOIN payments ON true),
c AS (SELECT threshold, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
t AS (SELECT threshold, count(*) FILTER (WHERE k = 'TP') AS tp, count(*) FILTER (WHERE k = 'FP') AS fp,
             count(*) FILTER (WHERE k = 'TN') AS tn, count(*) FILTER (WHERE k = 'FN') AS fn FROM c GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn,
       coalesce(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
       coalesce(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision
FROM t
