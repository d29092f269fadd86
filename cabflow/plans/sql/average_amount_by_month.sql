SELECT ano, mes,
       CAST(round(CAST(CAST(avg(total_amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS media_valor_total_recebido
FROM clean GROUP BY ano, mes ORDER BY ano, mes
