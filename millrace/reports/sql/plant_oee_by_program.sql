SELECT plant_id, work_center_id, product_id, program_type, date,
       oee_pct, availability_pct, downtime_min, throughput_qty
FROM gold_plant_oee JOIN dim_product USING (product_id)
WHERE program_type = 'EV'
