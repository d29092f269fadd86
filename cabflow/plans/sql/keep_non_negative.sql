SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, ano, mes
FROM unified WHERE total_amount >= 0
