-- Payments unchanged: the bound table is the input itself.
SELECT * FROM payments
