-- One point per three-decimal score bucket, accumulated from the top; NULL bucket last.
WITH b AS (SELECT CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE CAST(round_even(CAST(probability AS DECIMAL(18,9)), 3) AS DOUBLE) END AS score_bucket, label FROM payments WHERE label IN (0, 1)),
g AS (SELECT score_bucket, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM b GROUP BY score_bucket),
w AS (SELECT score_bucket, n,
             CAST(sum(pos) OVER (ORDER BY score_bucket DESC NULLS LAST) AS BIGINT) AS tp_cum,
             CAST(sum(neg) OVER (ORDER BY score_bucket DESC NULLS LAST) AS BIGINT) AS fp_cum,
             sum(pos) OVER () AS p
      FROM g)
SELECT score_bucket, n, tp_cum, fp_cum, tp_cum / NULLIF(CAST(p AS DOUBLE), 0) AS recall,
       tp_cum / CAST(tp_cum + fp_cum AS DOUBLE) AS precision
FROM w
