-- Whole histories, over payments and review cohorts, of every user with a false positive or negative.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST, use_dt NULLS LAST, price NULLS LAST,
                                                    discount NULLS LAST, pay_method NULLS LAST, label NULLS LAST, probability NULLS LAST) = 1
),
c AS (SELECT DISTINCT * FROM cohort_payments),
s AS (
  SELECT 'payments' AS source, txn_id, user_id, shop_id, use_dt, price, discount, pay_method, label, probability, ingest_ts FROM p
  UNION ALL
  SELECT cohort, txn_id, user_id, shop_id,
         CASE WHEN regexp_full_match(trim(use_dt), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(trim(use_dt), 'T', ' ') AS TIMESTAMP) END,
         price, NULL, pay_method, label, probability, NULL
  FROM c
),
k AS (
  SELECT *, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS predicted_label,
         CASE WHEN probability >= 0.5 THEN CASE label WHEN 1 THEN 'TP' ELSE 'FP' END ELSE CASE label WHEN 1 THEN 'FN' ELSE 'TN' END END AS classification_type
  FROM s WHERE label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY use_dt NULLS LAST, txn_id NULLS LAST, source NULLS LAST, shop_id NULLS LAST, price NULLS LAST,
                                                  discount NULLS LAST, pay_method NULLS LAST, label NULLS LAST, probability NULLS LAST, ingest_ts NULLS LAST) AS seq
FROM k WHERE user_id IN (SELECT user_id FROM k WHERE classification_type IN ('FP', 'FN'))
