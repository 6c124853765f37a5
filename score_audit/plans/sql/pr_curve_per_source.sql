-- Tie-aware three-decimal curve per source: payments and each review cohort.
WITH s AS (SELECT 'payments' AS source, probability, label FROM payments
           UNION ALL SELECT cohort, probability, label FROM cohort_payments),
b AS (SELECT source, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE CAST(round_even(CAST(probability AS DECIMAL(18,9)), 3) AS DOUBLE) END AS score_bucket, label FROM s WHERE label IN (0, 1)),
g AS (SELECT source, score_bucket, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM b GROUP BY source, score_bucket),
w AS (SELECT source, score_bucket, n,
             CAST(sum(pos) OVER (PARTITION BY source ORDER BY score_bucket DESC NULLS LAST) AS BIGINT) AS tp_cum,
             CAST(sum(neg) OVER (PARTITION BY source ORDER BY score_bucket DESC NULLS LAST) AS BIGINT) AS fp_cum,
             sum(pos) OVER (PARTITION BY source) AS p
      FROM g)
SELECT source, score_bucket, n, tp_cum, fp_cum, tp_cum / NULLIF(CAST(p AS DOUBLE), 0) AS recall,
       tp_cum / CAST(tp_cum + fp_cum AS DOUBLE) AS precision
FROM w
