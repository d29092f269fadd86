SELECT landing_id, ano, mes, passenger_count, total_amount, trip_distance
FROM checked
WHERE passenger_count <= 0 OR passenger_count > 6
