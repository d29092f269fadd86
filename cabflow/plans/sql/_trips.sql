WITH current_landing AS (
  SELECT landing_id FROM (
    SELECT landing_id,
           row_number() OVER (PARTITION BY dataset, ano, mes
                              ORDER BY landed_at DESC, landing_id DESC) AS rn
    FROM landings WHERE status = 'delivered')
  WHERE rn = 1
),
unified AS (
  SELECT CAST(vendorid AS BIGINT) AS vendorid,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(ratecodeid AS DOUBLE) AS ratecodeid,
         CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
         CAST(pulocationid AS BIGINT) AS pulocationid,
         CAST(dolocationid AS BIGINT) AS dolocationid,
         CAST(payment_type AS BIGINT) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee,
         CAST(NULL AS DOUBLE) AS cbd_congestion_fee,
         CAST(landing_id AS BIGINT) AS landing_id, ano, mes
  FROM yellow_trips WHERE landing_id IN (SELECT landing_id FROM current_landing)
  UNION ALL
  SELECT CAST(vendorid AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP),
         CAST(tpep_dropoff_datetime AS TIMESTAMP), CAST(passenger_count AS DOUBLE),
         CAST(trip_distance AS DOUBLE), CAST(ratecodeid AS DOUBLE), CAST(NULL AS VARCHAR),
         CAST(pulocationid AS BIGINT), CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT),
         CAST(fare_amount AS DOUBLE), CAST(extra AS DOUBLE), CAST(mta_tax AS DOUBLE),
         CAST(tip_amount AS DOUBLE), CAST(tolls_amount AS DOUBLE),
         CAST(improvement_surcharge AS DOUBLE), CAST(total_amount AS DOUBLE),
         CAST(congestion_surcharge AS DOUBLE), CAST(airport_fee AS DOUBLE),
         CAST(cbd_congestion_fee AS DOUBLE), CAST(landing_id AS BIGINT), ano, mes
  FROM trip_resends WHERE landing_id IN (SELECT landing_id FROM current_landing)
),
derived AS (
  SELECT *,
         (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0)
          - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0 AS duracao_minutos,
         fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
           + congestion_surcharge + airport_fee AS parts_sum
  FROM unified
),
checked AS (
  SELECT *, CASE WHEN duracao_minutos = 0 THEN NULL
                 ELSE trip_distance / (duracao_minutos / 60.0) END AS velocidade_mph
  FROM derived
),
kept AS (
  SELECT * FROM unified
  WHERE vendorid IS NOT NULL
    AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count > 0 AND total_amount >= 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime
),
clean AS (
  SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime,
         tpep_dropoff_datetime, ano, mes
  FROM kept
)
