SELECT landing_id, ano, mes, trip_distance, duracao_minutos, velocidade_mph
FROM checked
WHERE duracao_minutos > 0 AND velocidade_mph > 100
