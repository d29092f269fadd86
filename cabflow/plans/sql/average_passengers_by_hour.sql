SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hora_do_dia,
       CAST(round(CAST(CAST(avg(passenger_count) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS media_passageiros
FROM clean WHERE ano = '2023' AND mes = '05'
GROUP BY hour(tpep_pickup_datetime) ORDER BY hora_do_dia
