-- For each month, all earlier rows' scores are tried as thresholds.
WITH p AS (
  SELECT strftime(use_dt, '%Y-%m') AS month, label, probability AS s FROM payments WHERE label IN (0, 1) AND NOT isnan(probability) AND use_dt IS NOT NULL
),
c AS (SELECT month, s, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg FROM p GROUP BY month, s),
e AS (SELECT m.month, c.s, sum(pos) AS pos, sum(neg) AS neg FROM (SELECT DISTINCT month FROM p) m JOIN c ON c.month < m.month GROUP BY m.month, c.s),
r AS (
  SELECT month, s, sum(pos) OVER up AS tp, sum(neg) OVER up AS fp, sum(pos) OVER (PARTITION BY month) AS frauds
  FROM e WINDOW up AS (PARTITION BY month ORDER BY s DESC)
),
t AS (SELECT month, s AS threshold, tp / frauds AS past_recall, tp / (tp + fp) AS past_precision FROM r WHERE frauds > 0 AND tp / frauds >= 0.9 QUALIFY row_number() OVER (PARTITION BY month ORDER BY s DESC) = 1),
o AS (
  SELECT t.*, count(*) FILTER (label = 1 AND s >= threshold) AS tp, count(*) FILTER (label = 0 AND s >= threshold) AS fp,
         count(*) FILTER (label = 0 AND s < threshold) AS tn, count(*) FILTER (label = 1 AND s < threshold) AS fn
  FROM t JOIN p USING (month) GROUP BY ALL
)
SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision FROM o
