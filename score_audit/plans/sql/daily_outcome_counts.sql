-- Rows and outcome counts per payment day at 0.5; NULL times form the NULL day.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT CAST(use_dt AS DATE) AS day, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE k = 'TP') AS tp, count(*) FILTER (WHERE k = 'FP') AS fp,
       count(*) FILTER (WHERE k = 'TN') AS tn, count(*) FILTER (WHERE k = 'FN') AS fn
FROM c GROUP BY day
