SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, landing_id, ano, mes
FROM checked
WHERE NOT coalesce((trip_distance > 100) OR (pulocationid < 1 OR pulocationid > 265 OR dolocationid < 1 OR dolocationid > 265) OR (ratecodeid < 1 OR ratecodeid > 6) OR (abs(total_amount - parts_sum) > 2) OR (duracao_minutos > 0 AND velocidade_mph > 100) OR (payment_type NOT IN (1, 2, 3, 4, 5, 6)), false)
