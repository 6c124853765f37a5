-- Victims are dated by their first fraud; their last normal payment before it, per shop and at any shop.
WITH p AS (SELECT * FROM payments WHERE user_id IS NOT NULL AND use_dt IS NOT NULL AND label IN (0, 1)),
v AS (SELECT user_id, min(use_dt) AS fraud FROM p WHERE label = 1 GROUP BY user_id),
b AS (
  SELECT user_id, shop_id, fraud, max(use_dt) AS last_there FROM p JOIN v USING (user_id)
  WHERE label = 0 AND use_dt < fraud GROUP BY user_id, shop_id, fraud
),
s AS (SELECT user_id, max(last_there) AS last_anywhere FROM b GROUP BY user_id),
t AS (
  SELECT shop_id, count(*) AS victims, count(*) FILTER (last_there = last_anywhere) AS last_stop_victims,
         avg((epoch_us(fraud) - epoch_us(last_there)) / 86400000000.0) AS mean_days_to_fraud
  FROM b JOIN s USING (user_id) GROUP BY shop_id
)
SELECT c.shop_id, c.customers, coalesce(victims, 0) AS victims, coalesce(victims, 0) / c.customers AS victim_share,
       coalesce(last_stop_victims, 0) AS last_stop_victims, mean_days_to_fraud
FROM (SELECT shop_id, count(DISTINCT user_id) AS customers FROM p WHERE label = 0 GROUP BY shop_id) c
LEFT JOIN t ON t.shop_id IS NOT DISTINCT FROM c.shop_id
