, hours AS (SELECT DISTINCT ano, mes, hour(tpep_pickup_datetime) AS hora FROM clean)
SELECT 'bronze' AS table_name, ano, mes, count(*) AS rows, count(*) AS trips FROM unified GROUP BY ano, mes
UNION ALL
SELECT 'silver', ano, mes, count(*), count(*) FROM clean GROUP BY ano, mes
UNION ALL
SELECT 'gold_monthly_revenue', ano, mes, 1, count(*) FROM clean GROUP BY ano, mes
UNION ALL
SELECT 'gold_hourly_passengers', ano, mes, (SELECT count(*) FROM hours AS h WHERE h.ano = c.ano AND h.mes = c.mes), count(*)
FROM clean AS c GROUP BY ano, mes
