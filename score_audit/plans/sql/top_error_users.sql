-- The 20 users with the most FP plus FN rows at 0.5.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT user_id, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p WHERE user_id IS NOT NULL),
u AS (SELECT user_id, count(*) FILTER (WHERE k = 'FP') AS fp, count(*) FILTER (WHERE k = 'FN') AS fn FROM c GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY fp + fn DESC, user_id) AS BIGINT) AS rank, user_id, fp + fn AS n_errors, fp, fn
FROM u WHERE fp + fn > 0
ORDER BY rank LIMIT 20
