, counts AS (
SELECT
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR tpep_pickup_datetime > TIMESTAMP '2023-12-31 00:00:00') AS BIGINT) AS outside_year,
  CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS reversed_times,
  CAST(count(*) FILTER (WHERE total_amount <= 0) AS BIGINT) AS non_positive_amount,
  CAST(count(*) FILTER (WHERE passenger_count <= 0 OR passenger_count > 6) AS BIGINT) AS passenger_range,
  CAST(count(*) FILTER (WHERE trip_distance <= 0 AND total_amount > 0) AS BIGINT) AS charged_no_distance,
  CAST(count(*) FILTER (WHERE duracao_minutos > 1440) AS BIGINT) AS long_duration,
  CAST(count(*) FILTER (WHERE trip_distance > 100) AS BIGINT) AS long_distance,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2023-06-01 00:00:00') AS BIGINT) AS outside_scope,
  CAST(count(*) FILTER (WHERE pulocationid < 1 OR pulocationid > 265 OR dolocationid < 1 OR dolocationid > 265) AS BIGINT) AS location_ids,
  CAST(count(*) FILTER (WHERE ratecodeid < 1 OR ratecodeid > 6) AS BIGINT) AS rate_code,
  CAST(count(*) FILTER (WHERE abs(total_amount - parts_sum) > 2) AS BIGINT) AS fare_total,
  CAST(count(*) FILTER (WHERE duracao_minutos > 0 AND velocidade_mph > 100) AS BIGINT) AS speed,
  CAST(count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT) AS payment_type
FROM checked
)
SELECT 'outside_year' AS check, outside_year AS violations FROM counts
UNION ALL
SELECT 'reversed_times' AS check, reversed_times AS violations FROM counts
UNION ALL
SELECT 'non_positive_amount' AS check, non_positive_amount AS violations FROM counts
UNION ALL
SELECT 'passenger_range' AS check, passenger_range AS violations FROM counts
UNION ALL
SELECT 'charged_no_distance' AS check, charged_no_distance AS violations FROM counts
UNION ALL
SELECT 'long_duration' AS check, long_duration AS violations FROM counts
UNION ALL
SELECT 'long_distance' AS check, long_distance AS violations FROM counts
UNION ALL
SELECT 'outside_scope' AS check, outside_scope AS violations FROM counts
UNION ALL
SELECT 'location_ids' AS check, location_ids AS violations FROM counts
UNION ALL
SELECT 'rate_code' AS check, rate_code AS violations FROM counts
UNION ALL
SELECT 'fare_total' AS check, fare_total AS violations FROM counts
UNION ALL
SELECT 'speed' AS check, speed AS violations FROM counts
UNION ALL
SELECT 'payment_type' AS check, payment_type AS violations FROM counts
