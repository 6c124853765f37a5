-- Each user's alarms in time order, a new case wherever more than 96 hours lie since the one before.
WITH a AS (
  SELECT *, CASE WHEN use_dt - lag(use_dt) OVER (PARTITION BY user_id ORDER BY use_dt) <= INTERVAL 96 HOURS THEN 0 ELSE 1 END AS opens
  FROM payments WHERE probability >= 0.5 AND NOT isnan(probability) AND user_id IS NOT NULL AND use_dt IS NOT NULL
),
c AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY use_dt, opens DESC ROWS UNBOUNDED PRECEDING) AS n FROM a)
SELECT user_id, min(use_dt) AS case_start, max(use_dt) AS case_end, count(DISTINCT txn_id) AS n_payments,
       count(DISTINCT txn_id) FILTER (label = 1) AS n_fraud, count(DISTINCT txn_id) FILTER (label = 1) = 0 AS false_alarm
FROM c GROUP BY user_id, n
