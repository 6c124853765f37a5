-- Extents and error counts of users with an FP or FN at 0.5.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments WHERE user_id IS NOT NULL),
c AS (SELECT *, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
u AS (SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE k = 'FP') AS fp, count(*) FILTER (WHERE k = 'FN') AS fn,
             min(use_dt) AS first_ts, max(use_dt) AS last_ts, min(price) AS min_price, max(price) AS max_price
      FROM c GROUP BY user_id)
SELECT * FROM u WHERE fp + fn > 0
