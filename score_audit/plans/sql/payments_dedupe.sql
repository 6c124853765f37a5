-- The earliest delivery of every txn_id; copies tying on it are broken by their values, nulls first.
SELECT txn_id, user_id, shop_id, use_dt, price, discount, pay_method, label, probability, ingest_ts
FROM payments
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts, user_id NULLS FIRST, shop_id NULLS FIRST, use_dt NULLS FIRST, price NULLS FIRST,
                                                  discount NULLS FIRST, pay_method NULLS FIRST, label NULLS FIRST, probability NULLS FIRST) = 1
