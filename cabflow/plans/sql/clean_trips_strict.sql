SELECT * FROM clean
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
  AND total_amount > 0 AND passenger_count <= 6
