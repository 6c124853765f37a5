-- Area under the tie-aware curve for all rows and for each month: each bucket's precision times its gain in recall.
WITH r AS (SELECT label, use_dt, CASE WHEN probability IS NULL OR isnan(probability) THEN -1 ELSE CAST(round_even(CAST(probability AS DECIMAL(18,9)), 3) AS DOUBLE) END AS b
           FROM payments WHERE label IN (0, 1)),
p AS (SELECT 'all' AS period, b, label FROM r UNION ALL SELECT strftime(use_dt, '%Y-%m'), b, label FROM r WHERE use_dt IS NOT NULL),
g AS (SELECT period, b, count(*) AS n, sum(label) AS pos FROM p GROUP BY period, b),
w AS (SELECT *, sum(pos) OVER d / CAST(sum(n) OVER d AS DOUBLE) AS precision FROM g WINDOW d AS (PARTITION BY period ORDER BY b DESC))
SELECT period, CAST(sum(n) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_fraud, sum(precision * pos) / NULLIF(CAST(sum(pos) AS DOUBLE), 0) AS pr_auc
FROM w GROUP BY period
