SELECT landing_id, ano, mes, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       duracao_minutos, velocidade_mph
FROM checked
