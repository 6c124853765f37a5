-- Rows per first failing check, all six reasons present, with NULL user/time/price counts of the table.
WITH r AS (
  SELECT user_id, use_dt, price,
         CASE WHEN label IS NULL THEN 'label_null'
              WHEN label NOT IN (0, 1) THEN 'label_invalid'
              WHEN probability IS NULL THEN 'score_null'
              WHEN isnan(probability) THEN 'score_nan'
              WHEN probability < 0 OR probability > 1 THEN 'score_out_of_range'
              ELSE 'valid' END AS reason
  FROM payments),
reasons AS (SELECT * FROM (VALUES ('label_null'), ('label_invalid'), ('score_null'), ('score_nan'),
                                  ('score_out_of_range'), ('valid')) AS t(reason))
SELECT reasons.reason,
       count(r.reason) AS n,
       (SELECT count(*) FROM payments WHERE user_id IS NULL) AS null_user,
       (SELECT count(*) FROM payments WHERE use_dt IS NULL) AS null_time,
       (SELECT count(*) FROM payments WHERE price IS NULL) AS null_price
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
