SELECT ano, mes, payment_type, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS sum_total_amount, sum(tip_amount) AS sum_tip_amount
FROM unified GROUP BY ano, mes, payment_type
