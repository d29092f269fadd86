SELECT landing_id, ano, mes, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance
FROM checked
WHERE tpep_dropoff_datetime < tpep_pickup_datetime
