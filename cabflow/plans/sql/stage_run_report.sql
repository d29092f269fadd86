SELECT dataset, stage, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS avg_seconds,
       max((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS max_seconds
FROM stage_runs GROUP BY dataset, stage
