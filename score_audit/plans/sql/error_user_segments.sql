-- History segments of users with an FN row at 0.5.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
q AS (SELECT DISTINCT user_id FROM p WHERE label = 1 AND pred = 0 AND user_id IS NOT NULL),
r AS (
  SELECT user_id, use_dt, price, label,
         row_number() OVER (PARTITION BY user_id ORDER BY use_dt, txn_id, ingest_ts, price NULLS LAST, label NULLS LAST) AS i,
         lead(use_dt) OVER (PARTITION BY user_id ORDER BY use_dt, txn_id, ingest_ts, price NULLS LAST, label NULLS LAST) AS next_dt,
         lead(price) OVER (PARTITION BY user_id ORDER BY use_dt, txn_id, ingest_ts, price NULLS LAST, label NULLS LAST) AS next_price
  FROM payments WHERE user_id IN (SELECT user_id FROM q) AND use_dt IS NOT NULL)
SELECT user_id, CAST(i AS BIGINT) AS seq, use_dt AS start_ts, next_dt AS end_ts,
       epoch_us(use_dt) / 86400e6 AS start_day, epoch_us(next_dt) / 86400e6 AS end_day,
       price AS start_price, next_price AS end_price,
       CASE WHEN label = 0 THEN 'Normal' ELSE 'Fraud' END AS segment_class
FROM r WHERE next_dt IS NOT NULL AND label IN (0, 1)
