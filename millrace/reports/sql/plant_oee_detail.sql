SELECT plant_id, work_center_id, product_id, date,
       oee_pct, availability_pct, downtime_min, throughput_qty
FROM gold_plant_oee
WHERE date BETWEEN '2024-10-01' AND '2025-09-30'
