SELECT landing_id, ano, mes, ratecodeid
FROM checked
WHERE ratecodeid < 1 OR ratecodeid > 6
