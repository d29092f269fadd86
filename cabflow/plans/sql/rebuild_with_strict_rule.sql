SELECT ano, mes, CAST(count(*) AS BIGINT) AS total_trips,
       sum(total_amount) AS sum_total_amount,
       CAST(round(CAST(CAST(avg(total_amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS avg_total_amount
FROM clean
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
  AND total_amount > 0 AND passenger_count <= 6
GROUP BY ano, mes
