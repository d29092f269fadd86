SELECT landing_id, ano, mes, pulocationid, dolocationid
FROM checked
WHERE pulocationid < 1 OR pulocationid > 265 OR dolocationid < 1 OR dolocationid > 265
