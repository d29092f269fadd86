SELECT ano, mes, CAST(count(*) AS BIGINT) AS total_trips,
       sum(total_amount) AS sum_total_amount,
       CAST(round(CAST(CAST(avg(total_amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS avg_total_amount
FROM clean GROUP BY ano, mes
