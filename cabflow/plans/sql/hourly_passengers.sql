SELECT ano, mes, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hora,
       CAST(count(*) AS BIGINT) AS total_trips, sum(passenger_count) AS sum_passengers,
       CAST(round(CAST(CAST(avg(passenger_count) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS avg_passenger_count
FROM clean GROUP BY ano, mes, hour(tpep_pickup_datetime)
