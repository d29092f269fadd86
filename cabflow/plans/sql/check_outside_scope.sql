SELECT landing_id, ano, mes, tpep_pickup_datetime
FROM checked
WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2023-06-01 00:00:00'
