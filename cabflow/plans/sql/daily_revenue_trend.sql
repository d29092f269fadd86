, days AS (
  SELECT CAST(d AS DATE) AS trip_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY) AS g(d)
),
sums AS (
  SELECT trip_date, count(c.total_amount) AS total_trips, coalesce(sum(c.total_amount), 0) AS sum_total_amount
  FROM days LEFT JOIN clean AS c ON CAST(c.tpep_pickup_datetime AS DATE) = trip_date
  GROUP BY trip_date
)
SELECT a.trip_date, a.total_trips, a.sum_total_amount,
       CASE WHEN a.trip_date >= DATE '2023-01-07' THEN
         (SELECT avg(b.sum_total_amount) FROM sums AS b
          WHERE b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date) END AS week_mean,
       a.sum_total_amount / nullif(w.sum_total_amount, 0) AS week_ratio
FROM sums AS a LEFT JOIN sums AS w ON w.trip_date = a.trip_date - 7
