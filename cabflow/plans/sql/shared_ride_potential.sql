, rides AS (
  SELECT t.pulocationid, dz.borough AS dropoff_borough, t.tpep_pickup_datetime AS pickup
  FROM (SELECT DISTINCT * FROM kept) AS t
  JOIN taxi_zones AS pz ON pz.location_id = t.pulocationid
  JOIN taxi_zones AS dz ON dz.location_id = t.dolocationid
  WHERE t.pulocationid NOT IN (264, 265) AND t.dolocationid NOT IN (264, 265)
),
gaps AS (
  SELECT *, CASE WHEN pickup - lag(pickup) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
  FROM rides WINDOW w AS (PARTITION BY pulocationid, dropoff_borough ORDER BY pickup)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY pulocationid, dropoff_borough ORDER BY pickup
                              ROWS UNBOUNDED PRECEDING) AS run FROM gaps
),
sized AS (SELECT pulocationid, dropoff_borough, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT pulocationid, dropoff_borough, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sized GROUP BY 1, 2
