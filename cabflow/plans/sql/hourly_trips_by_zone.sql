SELECT ano, mes, pulocationid, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hora,
       CAST(count(*) AS BIGINT) AS total_trips, sum(passenger_count) AS sum_passengers
FROM kept GROUP BY ano, mes, pulocationid, hour(tpep_pickup_datetime)
