, every_trip AS (
  SELECT landing_id, CAST(vendorid AS BIGINT) AS vendorid, CAST(passenger_count AS DOUBLE) AS passenger_count,
         total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL
  SELECT landing_id, vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM trip_resends
),
sums AS (
  SELECT landing_id, count(*) AS n, sum(total_amount) AS total FROM every_trip
  WHERE vendorid IS NOT NULL AND passenger_count > 0 AND NOT isnan(passenger_count)
    AND total_amount >= 0 AND NOT isnan(total_amount) AND tpep_dropoff_datetime > tpep_pickup_datetime
  GROUP BY landing_id
),
versions AS (
  SELECT l.*, coalesce(n, 0) AS total_trips, coalesce(total, 0) AS sum_total_amount
  FROM landings AS l LEFT JOIN sums USING (landing_id) WHERE status = 'delivered'
)
SELECT landing_id, dataset, ano, mes, row_number() OVER w AS version, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, total_trips, sum_total_amount,
       sum_total_amount - lag(sum_total_amount) OVER w AS revenue_change
FROM versions WINDOW w AS (PARTITION BY dataset, ano, mes ORDER BY landed_at, landing_id)
