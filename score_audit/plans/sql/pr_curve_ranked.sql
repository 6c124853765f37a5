-- Rows ranked by bucket (high first, NULL last), txn_id, ingest_ts; running positives.
WITH b AS (SELECT txn_id, ingest_ts, probability, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE CAST(round_even(CAST(probability AS DECIMAL(18,9)), 3) AS DOUBLE) END AS bucket, label FROM payments WHERE label IN (0, 1)),
r AS (SELECT txn_id, bucket,
             row_number() OVER (ORDER BY bucket DESC NULLS LAST, txn_id, ingest_ts, probability NULLS LAST, label) AS rank,
             sum(label) OVER (ORDER BY bucket DESC NULLS LAST, txn_id, ingest_ts, probability NULLS LAST, label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_cum,
             sum(label) OVER () AS p
      FROM b)
SELECT CAST(rank AS BIGINT) AS rank, txn_id, bucket, CAST(tp_cum AS BIGINT) AS tp_cum,
       tp_cum / NULLIF(CAST(p AS DOUBLE), 0) AS recall, tp_cum / CAST(rank AS DOUBLE) AS precision
FROM r
