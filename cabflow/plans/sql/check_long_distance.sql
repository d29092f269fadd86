SELECT landing_id, ano, mes, trip_distance, total_amount, duracao_minutos
FROM checked
WHERE trip_distance > 100
