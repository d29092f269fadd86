SELECT ano, mes, column_name, missing FROM (
  SELECT ano, mes, 'vendorid' AS column_name, CAST(count(*) FILTER (WHERE vendorid IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'tpep_pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'tpep_dropoff_datetime' AS column_name, CAST(count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'passenger_count' AS column_name, CAST(count(*) FILTER (WHERE (passenger_count IS NULL OR isnan(passenger_count))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'trip_distance' AS column_name, CAST(count(*) FILTER (WHERE (trip_distance IS NULL OR isnan(trip_distance))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'ratecodeid' AS column_name, CAST(count(*) FILTER (WHERE (ratecodeid IS NULL OR isnan(ratecodeid))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'store_and_fwd_flag' AS column_name, CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'pulocationid' AS column_name, CAST(count(*) FILTER (WHERE pulocationid IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'dolocationid' AS column_name, CAST(count(*) FILTER (WHERE dolocationid IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'fare_amount' AS column_name, CAST(count(*) FILTER (WHERE (fare_amount IS NULL OR isnan(fare_amount))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'extra' AS column_name, CAST(count(*) FILTER (WHERE (extra IS NULL OR isnan(extra))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE (mta_tax IS NULL OR isnan(mta_tax))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'tip_amount' AS column_name, CAST(count(*) FILTER (WHERE (tip_amount IS NULL OR isnan(tip_amount))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'tolls_amount' AS column_name, CAST(count(*) FILTER (WHERE (tolls_amount IS NULL OR isnan(tolls_amount))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'improvement_surcharge' AS column_name, CAST(count(*) FILTER (WHERE (improvement_surcharge IS NULL OR isnan(improvement_surcharge))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'congestion_surcharge' AS column_name, CAST(count(*) FILTER (WHERE (congestion_surcharge IS NULL OR isnan(congestion_surcharge))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'airport_fee' AS column_name, CAST(count(*) FILTER (WHERE (airport_fee IS NULL OR isnan(airport_fee))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'cbd_congestion_fee' AS column_name, CAST(count(*) FILTER (WHERE (cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee))) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
UNION ALL
  SELECT ano, mes, 'landing_id' AS column_name, CAST(count(*) FILTER (WHERE landing_id IS NULL) AS BIGINT) AS missing FROM unified GROUP BY ano, mes
)
