, bounds AS (
  SELECT *, make_timestamp(CAST(ano AS BIGINT), CAST(mes AS BIGINT), 1, 0, 0, 0) AS m0
  FROM unified
)
SELECT ano, mes, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime >= m0
                             AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH) AS BIGINT)
         AS pickup_in_month,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime < m0) AS BIGINT) AS pickup_before,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime >= m0 + INTERVAL 1 MONTH) AS BIGINT)
         AS pickup_after,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS pickup_null
FROM bounds GROUP BY ano, mes
