SELECT k.ano, k.mes, k.pulocationid, z.borough, z.zone,
       CAST(count(*) AS BIGINT) AS total_trips, sum(k.total_amount) AS sum_total_amount,
       CAST(round(CAST(CAST(avg(k.total_amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS avg_total_amount
FROM kept k LEFT JOIN taxi_zones z ON z.location_id = k.pulocationid
GROUP BY k.ano, k.mes, k.pulocationid, z.borough, z.zone
