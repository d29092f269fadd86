, b AS (SELECT ano, mes, count(*) AS n FROM unified GROUP BY ano, mes),
  s AS (SELECT ano, mes, count(*) AS n FROM clean GROUP BY ano, mes)
SELECT b.ano, b.mes, CAST(b.n AS BIGINT) AS bronze_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows,
       CAST(b.n - coalesce(s.n, 0) AS BIGINT) AS rejected_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS gold_trips
FROM b LEFT JOIN s USING (ano, mes)
