-- Counts, recall and precision at 0.5 per source after stacking.
WITH s AS (SELECT 'payments' AS source, probability, label FROM payments
           UNION ALL SELECT cohort, probability, label FROM cohort_payments),
p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM s),
c AS (SELECT source, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
t AS (SELECT source, count(*) FILTER (WHERE k = 'TP') AS tp, count(*) FILTER (WHERE k = 'FP') AS fp,
             count(*) FILTER (WHERE k = 'TN') AS tn, count(*) FILTER (WHERE k = 'FN') AS fn FROM c GROUP BY source)
SELECT source, tp, fp, tn, fn,
       coalesce(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
       coalesce(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision
FROM t
