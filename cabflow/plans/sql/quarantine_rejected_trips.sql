SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       ano, mes,
       CASE WHEN vendorid IS NULL OR passenger_count IS NULL OR isnan(passenger_count)
                 OR total_amount IS NULL OR isnan(total_amount)
                 OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
              THEN 'incomplete'
            WHEN passenger_count <= 0 THEN 'no_passengers'
            WHEN total_amount < 0 THEN 'negative_total'
            ELSE 'not_time_ordered' END AS reason
FROM unified
WHERE NOT (vendorid IS NOT NULL
    AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count > 0 AND total_amount >= 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime)
