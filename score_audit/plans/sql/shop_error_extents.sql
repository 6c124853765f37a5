-- Users with errors at each shop at 0.5, the errors' time span, and the shop's numbers of such users.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT *, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
u AS (SELECT shop_id, user_id, count(*) FILTER (WHERE k = 'FP') AS fp, count(*) FILTER (WHERE k = 'FN') AS fn,
             min(use_dt) AS first_error_ts, max(use_dt) AS last_error_ts
      FROM c WHERE k IN ('FP', 'FN') AND user_id IS NOT NULL GROUP BY shop_id, user_id)
SELECT *, count(*) OVER (PARTITION BY shop_id) AS shop_error_users, count(*) FILTER (WHERE fn > 0) OVER (PARTITION BY shop_id) AS shop_missed_users
FROM u
