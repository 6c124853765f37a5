-- The tie-aware point of every counted payment.
WITH b AS (SELECT txn_id, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE CAST(round_even(CAST(probability AS DECIMAL(18,9)), 3) AS DOUBLE) END AS bucket, label FROM payments WHERE label IN (0, 1)),
g AS (SELECT bucket, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM b GROUP BY bucket),
w AS (SELECT bucket,
             CAST(sum(pos) OVER (ORDER BY bucket DESC NULLS LAST) AS BIGINT) AS tp_cum,
             CAST(sum(neg) OVER (ORDER BY bucket DESC NULLS LAST) AS BIGINT) AS fp_cum,
             sum(pos) OVER () AS p
      FROM g)
SELECT b.txn_id, b.bucket, w.tp_cum, w.fp_cum, w.tp_cum / NULLIF(CAST(w.p AS DOUBLE), 0) AS recall,
       w.tp_cum / CAST(w.tp_cum + w.fp_cum AS DOUBLE) AS precision
FROM b JOIN w ON b.bucket IS NOT DISTINCT FROM w.bucket
