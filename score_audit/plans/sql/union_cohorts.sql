-- Payments and the review cohort stacked by name, cohort times parsed from text.
SELECT txn_id, user_id, shop_id, use_dt, price, discount, pay_method, label, probability, ingest_ts, CAST(NULL AS VARCHAR) AS cohort
FROM payments
UNION ALL
SELECT txn_id, user_id, shop_id, CASE WHEN regexp_full_match(trim(use_dt), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(trim(use_dt), 'T', ' ') AS TIMESTAMP) END AS use_dt, price, CAST(NULL AS DOUBLE) AS discount, pay_method, label, probability,
       CAST(NULL AS TIMESTAMP) AS ingest_ts, cohort
FROM cohort_payments
