SELECT ano, mes, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT ano, mes, count(*) AS n FROM unified
      GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
               trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
               payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
               improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
               cbd_congestion_fee, landing_id, ano, mes)
GROUP BY ano, mes
