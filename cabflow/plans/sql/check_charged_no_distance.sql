SELECT landing_id, ano, mes, trip_distance, total_amount, passenger_count
FROM checked
WHERE trip_distance <= 0 AND total_amount > 0
