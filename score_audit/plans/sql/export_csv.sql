-- Every payment, as written and read back.
SELECT * FROM payments
