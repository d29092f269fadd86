SELECT landing_id, ano, mes, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount
FROM checked
WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR tpep_pickup_datetime > TIMESTAMP '2023-12-31 00:00:00'
