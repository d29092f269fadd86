SELECT k.ano, k.mes, pz.borough AS pickup_borough, dz.borough AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS total_trips, sum(k.total_amount) AS sum_total_amount
FROM kept k
LEFT JOIN taxi_zones pz ON pz.location_id = k.pulocationid
LEFT JOIN taxi_zones dz ON dz.location_id = k.dolocationid
GROUP BY 1, 2, 3, 4
