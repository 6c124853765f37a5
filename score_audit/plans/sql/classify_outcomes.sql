-- Prediction and outcome of every payment at 0.5.
WITH p AS (SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS pred FROM payments)
SELECT txn_id, user_id, shop_id, use_dt, price, discount, pay_method, label, probability, ingest_ts,
       pred AS predicted_label, CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS classification_type
FROM p
