SELECT ano, mes, count(*) AS total_slips, count(*) FILTER (tip_amount > 0) AS tipped_slips,
       sum(tip_amount) AS sum_tip_amount,
       CAST(round(CAST(CAST(avg(tip_amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_tip_amount
FROM card_slips
WHERE vendorid IS NOT NULL AND passenger_count > 0 AND NOT isnan(passenger_count)
  AND tip_amount >= 0 AND NOT isnan(tip_amount) AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY ano, mes
