SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, ano, mes
FROM unified
WHERE vendorid IS NOT NULL
  AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
