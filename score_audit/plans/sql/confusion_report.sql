-- Six report rows at 0.5; ratios as exact four-decimal text, halves to even.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS k FROM p),
t AS (SELECT count(*) FILTER (WHERE k = 'TP') AS tp, count(*) FILTER (WHERE k = 'FP') AS fp,
             count(*) FILTER (WHERE k = 'TN') AS tn, count(*) FILTER (WHERE k = 'FN') AS fn FROM c),
r AS (SELECT *, tp * 10000 AS num_r, tp + fn AS den_r, tp + fp AS den_p FROM t),
q AS (SELECT *,
        CASE WHEN den_r = 0 THEN 0 ELSE num_r // den_r END AS qr, CASE WHEN den_r = 0 THEN 0 ELSE num_r % den_r END AS rr,
        CASE WHEN den_p = 0 THEN 0 ELSE num_r // den_p END AS qp, CASE WHEN den_p = 0 THEN 0 ELSE num_r % den_p END AS rp
      FROM r),
u AS (SELECT *,
        CASE WHEN 2 * rr > den_r OR (2 * rr = den_r AND den_r > 0 AND qr % 2 = 1) THEN qr + 1 ELSE qr END AS ur,
        CASE WHEN 2 * rp > den_p OR (2 * rp = den_p AND den_p > 0 AND qp % 2 = 1) THEN qp + 1 ELSE qp END AS up
      FROM q)
SELECT CAST(position AS BIGINT) AS position, item, value FROM (
  SELECT 1 AS position, 'TP' AS item, CAST(tp AS VARCHAR) AS value FROM u UNION ALL
  SELECT 2, 'FP', CAST(fp AS VARCHAR) FROM u UNION ALL
  SELECT 3, 'TN', CAST(tn AS VARCHAR) FROM u UNION ALL
  SELECT 4, 'FN', CAST(fn AS VARCHAR) FROM u UNION ALL
  SELECT 5, 'Recall', printf('%d.%04d', ur // 10000, ur % 10000) FROM u UNION ALL
  SELECT 6, 'Precision', printf('%d.%04d', up // 10000, up % 10000) FROM u)
