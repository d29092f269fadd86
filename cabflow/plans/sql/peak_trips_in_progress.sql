, days AS (
  SELECT d AS day_start, d + INTERVAL 1 DAY AS day_end
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY) AS g(d)
),
instants AS (
  SELECT day_start, day_start AS instant FROM days
  UNION
  SELECT day_start, tpep_pickup_datetime FROM days
  JOIN clean ON tpep_pickup_datetime >= day_start AND tpep_pickup_datetime < day_end
),
begun AS (
  SELECT i.day_start, i.instant, count(c.vendorid) AS n
  FROM instants AS i
  LEFT JOIN clean AS c ON c.tpep_pickup_datetime <= i.instant AND c.tpep_dropoff_datetime > i.instant
  GROUP BY i.day_start, i.instant
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY n DESC, instant) AS place FROM begun
)
SELECT CAST(day_start AS DATE) AS trip_date, n AS peak_trips, instant AS peak_at FROM ranked WHERE place = 1
