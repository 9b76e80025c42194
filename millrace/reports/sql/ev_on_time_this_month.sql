SELECT avg(on_time_pct) AS on_time_pct
FROM gold_on_time_delivery JOIN dim_customer USING (customer_id)
WHERE date >= '2025-11-01' AND instr(program_name, 'EV') > 0
