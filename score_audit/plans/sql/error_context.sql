-- Every misclassified payment joined to all earlier payments of its user.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST, use_dt NULLS LAST, price NULLS LAST,
                                                    discount NULLS LAST, pay_method NULLS LAST, label NULLS LAST, probability NULLS LAST) = 1
),
t AS (SELECT * FROM p WHERE user_id IS NOT NULL AND use_dt IS NOT NULL),
e AS (
  SELECT *, CASE label WHEN 0 THEN 'FP' ELSE 'FN' END AS classification_type FROM t
  WHERE NOT isnan(probability) AND (label = 0 AND probability >= 0.5 OR label = 1 AND probability < 0.5)
)
SELECT e.txn_id, e.user_id, e.shop_id, e.use_dt, e.price, e.probability, e.classification_type, count(b.txn_id) AS n_before,
       count(b.txn_id) FILTER (b.use_dt >= e.use_dt - INTERVAL 24 HOURS) AS n_day_before, count(b.txn_id) FILTER (b.label = 1) AS frauds_before,
       max(b.use_dt) AS last_before_ts, avg(b.price) AS mean_price_before, max(b.price) AS max_price_before,
       count(b.txn_id) FILTER (b.shop_id = e.shop_id) = 0 AS new_shop
FROM e LEFT JOIN t b ON b.user_id = e.user_id AND b.use_dt < e.use_dt
GROUP BY ALL
