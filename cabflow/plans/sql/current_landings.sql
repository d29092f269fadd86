SELECT dataset, ano, mes,
       arg_max(landing_id, (landed_at, landing_id)) FILTER (WHERE status = 'delivered')
         AS current_landing_id,
       max(landed_at) FILTER (WHERE status = 'delivered') AS current_landed_at,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered_count,
       CAST(count(*) FILTER (WHERE status = 'missing') AS BIGINT) AS missing_count,
       CAST(greatest(count(*) FILTER (WHERE status = 'delivered') - 1, 0) AS BIGINT)
         AS superseded_count
FROM landings GROUP BY dataset, ano, mes
