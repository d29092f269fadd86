SELECT landing_id, ano, mes, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, parts_sum
FROM checked
WHERE abs(total_amount - parts_sum) > 2
