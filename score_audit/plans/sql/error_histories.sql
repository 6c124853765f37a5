-- Whole histories of users with an FN at 0.5, numbered by time (NULL last), txn_id, ingest_ts.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments),
c AS (SELECT txn_id, user_id, shop_id, use_dt, price, discount, pay_method, label, probability, ingest_ts,
             pred AS predicted_label, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS classification_type FROM p),
q AS (SELECT DISTINCT user_id FROM c WHERE classification_type = 'FN' AND user_id IS NOT NULL)
SELECT c.*, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY use_dt NULLS LAST, txn_id, ingest_ts, shop_id NULLS LAST, price NULLS LAST, discount NULLS LAST, pay_method NULLS LAST, label NULLS LAST, probability NULLS LAST) AS BIGINT) AS seq
FROM c JOIN q ON c.user_id = q.user_id
