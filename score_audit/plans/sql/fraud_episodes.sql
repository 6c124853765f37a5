-- Each user's frauds, a new episode wherever more than 96 hours lie since the one before.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST, use_dt NULLS LAST, price NULLS LAST,
                                                    discount NULLS LAST, pay_method NULLS LAST, label NULLS LAST, probability NULLS LAST) = 1
),
f AS (
  SELECT *, CASE WHEN use_dt - lag(use_dt) OVER (PARTITION BY user_id ORDER BY use_dt) <= INTERVAL 96 HOURS THEN 0 ELSE 1 END AS opens,
         CASE WHEN isnan(probability) THEN NULL ELSE probability >= 0.5 END AS caught
  FROM p WHERE label = 1 AND user_id IS NOT NULL AND use_dt IS NOT NULL
),
e AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY use_dt) AS episode FROM f)
SELECT user_id, CAST(episode AS BIGINT) AS episode, min(use_dt) AS first_ts, max(use_dt) AS last_ts, count(*) AS n_payments,
       count(*) FILTER (caught) AS n_caught, count(*) FILTER (NOT caught) AS n_missed, min(use_dt) FILTER (caught) AS first_caught_ts,
       coalesce(sum(price) FILTER (NOT caught), 0.0::DOUBLE) AS missed_amount
FROM e GROUP BY user_id, episode
