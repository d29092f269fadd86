, per_zone AS (
  SELECT ano, mes, pulocationid, CAST(count(*) AS BIGINT) AS total_trips
  FROM kept GROUP BY ano, mes, pulocationid
), ranked AS (
  SELECT *, sum(total_trips) OVER (PARTITION BY ano, mes) AS month_trips
  FROM per_zone
)
SELECT ano, mes, rank, pulocationid, total_trips, share FROM (
  SELECT ano, mes, pulocationid, total_trips,
         CAST(total_trips AS DOUBLE) / month_trips AS share,
         CAST(row_number() OVER (PARTITION BY ano, mes
                                 ORDER BY total_trips DESC, pulocationid) AS INTEGER) AS rank
  FROM ranked WHERE pulocationid IS NOT NULL)
WHERE rank <= 10
