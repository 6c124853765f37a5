-- The default-grid sweep per source (payments, then each review cohort), for every source
-- with at least one row that has a 0/1 label and a comparable score.
WITH s AS (SELECT 'payments' AS source, probability, label FROM payments
           UNION ALL SELECT cohort, probability, label FROM cohort_payments),
v AS (SELECT * FROM s WHERE label IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)),
g AS (SELECT DISTINCT threshold FROM threshold_grid WHERE grid_name = 'default'),
p AS (SELECT v.source, g.threshold, v.label, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= g.threshold THEN 1 ELSE 0 END AS pred FROM v JOIN g ON true),
c AS (SELECT source, threshold, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
t AS (SELECT source, threshold, count(*) FILTER (WHERE k = 'TP') AS tp, count(*) FILTER (WHERE k = 'FP') AS fp,
             count(*) FILTER (WHERE k = 'TN') AS tn, count(*) FILTER (WHERE k = 'FN') AS fn FROM c GROUP BY source, threshold)
SELECT source, threshold, tp, fp, tn, fn,
       coalesce(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
       coalesce(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision
FROM t
