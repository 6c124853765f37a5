-- At every default-grid threshold, whole numbered histories of the users with an FN there.
WITH g AS (SELECT DISTINCT threshold FROM threshold_grid WHERE grid_name = 'default'),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY use_dt NULLS LAST, txn_id, ingest_ts, shop_id NULLS LAST, price NULLS LAST, discount NULLS LAST, pay_method NULLS LAST, label NULLS LAST, probability NULLS LAST) AS seq
      FROM payments WHERE user_id IS NOT NULL),
p AS (SELECT g.threshold, s.*, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= g.threshold THEN 1 ELSE 0 END AS pred FROM g, s),
c AS (SELECT threshold, txn_id, user_id, shop_id, use_dt, price, discount, pay_method, label, probability, ingest_ts, pred AS predicted_label,
             CASE WHEN label = 1 AND pred = 1 THEN 'TP' WHEN label = 0 AND pred = 1 THEN 'FP' WHEN label = 0 AND pred = 0 THEN 'TN' WHEN label = 1 AND pred = 0 THEN 'FN' END AS classification_type, seq FROM p)
SELECT * FROM c WHERE (threshold, user_id) IN (SELECT (threshold, user_id) FROM c WHERE classification_type = 'FN')
