-- Users with an FP or FN at 0.5, numbered in text order, with the kinds they have.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT user_id, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p WHERE user_id IS NOT NULL),
u AS (SELECT user_id, bool_or(k = 'FP') AS has_fp, bool_or(k = 'FN') AS has_fn FROM c WHERE k IN ('FP', 'FN') GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS position, user_id, has_fp, has_fn FROM u
