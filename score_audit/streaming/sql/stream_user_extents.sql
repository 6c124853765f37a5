-- Row count, first and last time and price range per user.
SELECT user_id, count(*) AS n_rows, min(use_dt) AS first_ts, max(use_dt) AS last_ts, min(price) AS min_price, max(price) AS max_price
FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
