-- FP users and FN users at 0.5, each list numbered in text order.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT DISTINCT CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k, user_id FROM p)
SELECT k AS classification_type, CAST(row_number() OVER (PARTITION BY k ORDER BY user_id) AS BIGINT) AS position, user_id
FROM c WHERE k IN ('FP', 'FN') AND user_id IS NOT NULL
