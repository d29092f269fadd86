SELECT CAST(vendorid AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP),
       CAST(tpep_dropoff_datetime AS TIMESTAMP), CAST(passenger_count AS DOUBLE),
       CAST(trip_distance AS DOUBLE), CAST(ratecodeid AS DOUBLE), CAST(store_and_fwd_flag AS VARCHAR),
       CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, CAST(NULL AS DOUBLE), landing_id, ano, mes
FROM yellow_trips
UNION ALL
SELECT CAST(vendorid AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP),
       CAST(tpep_dropoff_datetime AS TIMESTAMP), CAST(passenger_count AS DOUBLE),
       trip_distance, CAST(ratecodeid AS DOUBLE), CAST(NULL AS VARCHAR),
       CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, landing_id, ano, mes
FROM trip_resends
