SELECT landing_id, ano, mes, payment_type
FROM checked
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)
