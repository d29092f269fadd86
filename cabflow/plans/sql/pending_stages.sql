, latest AS (
  SELECT dataset, ano, mes, landing_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, ano, mes
                                 ORDER BY landed_at DESC, landing_id DESC) AS rn
    FROM landings WHERE status = 'delivered')
  WHERE rn = 1
), wanted AS (
  SELECT l.*, s.stage FROM latest l,
    (VALUES ('bronze'), ('silver'), ('gold_monthly_revenue'), ('gold_hourly_passengers')) s(stage)
)
SELECT dataset, ano, mes, stage, landing_id FROM wanted w
WHERE NOT EXISTS (
  SELECT 1 FROM stage_runs r
  WHERE r.dataset = w.dataset AND r.stage = w.stage AND r.landing_id = w.landing_id
    AND r.status = 'success')
