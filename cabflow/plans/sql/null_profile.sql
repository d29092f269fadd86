SELECT
  CAST(count(*) FILTER (WHERE vendorid IS NULL) AS BIGINT) AS vendorid,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS tpep_pickup_datetime,
  CAST(count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS tpep_dropoff_datetime,
  CAST(count(*) FILTER (WHERE (passenger_count IS NULL OR isnan(passenger_count))) AS BIGINT) AS passenger_count,
  CAST(count(*) FILTER (WHERE (trip_distance IS NULL OR isnan(trip_distance))) AS BIGINT) AS trip_distance,
  CAST(count(*) FILTER (WHERE (ratecodeid IS NULL OR isnan(ratecodeid))) AS BIGINT) AS ratecodeid,
  CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS store_and_fwd_flag,
  CAST(count(*) FILTER (WHERE pulocationid IS NULL) AS BIGINT) AS pulocationid,
  CAST(count(*) FILTER (WHERE dolocationid IS NULL) AS BIGINT) AS dolocationid,
  CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS payment_type,
  CAST(count(*) FILTER (WHERE (fare_amount IS NULL OR isnan(fare_amount))) AS BIGINT) AS fare_amount,
  CAST(count(*) FILTER (WHERE (extra IS NULL OR isnan(extra))) AS BIGINT) AS extra,
  CAST(count(*) FILTER (WHERE (mta_tax IS NULL OR isnan(mta_tax))) AS BIGINT) AS mta_tax,
  CAST(count(*) FILTER (WHERE (tip_amount IS NULL OR isnan(tip_amount))) AS BIGINT) AS tip_amount,
  CAST(count(*) FILTER (WHERE (tolls_amount IS NULL OR isnan(tolls_amount))) AS BIGINT) AS tolls_amount,
  CAST(count(*) FILTER (WHERE (improvement_surcharge IS NULL OR isnan(improvement_surcharge))) AS BIGINT) AS improvement_surcharge,
  CAST(count(*) FILTER (WHERE (total_amount IS NULL OR isnan(total_amount))) AS BIGINT) AS total_amount,
  CAST(count(*) FILTER (WHERE (congestion_surcharge IS NULL OR isnan(congestion_surcharge))) AS BIGINT) AS congestion_surcharge,
  CAST(count(*) FILTER (WHERE (airport_fee IS NULL OR isnan(airport_fee))) AS BIGINT) AS airport_fee,
  CAST(count(*) FILTER (WHERE (cbd_congestion_fee IS NULL OR isnan(cbd_congestion_fee))) AS BIGINT) AS cbd_congestion_fee,
  CAST(count(*) FILTER (WHERE landing_id IS NULL) AS BIGINT) AS landing_id,
  CAST(count(*) FILTER (WHERE ano IS NULL) AS BIGINT) AS ano,
  CAST(count(*) FILTER (WHERE mes IS NULL) AS BIGINT) AS mes
FROM unified
