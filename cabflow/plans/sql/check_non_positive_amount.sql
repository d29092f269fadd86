SELECT landing_id, ano, mes, total_amount, fare_amount, payment_type, passenger_count
FROM checked
WHERE total_amount <= 0
