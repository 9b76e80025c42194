SELECT CASE grouping(plant_id, work_center_id, product_id, week)
           WHEN 15 THEN 'all' WHEN 7 THEN 'plant' WHEN 6 THEN 'plant_week'
           WHEN 3 THEN 'work_center' WHEN 13 THEN 'product'
       END AS grain,
       plant_id, work_center_id, product_id, week,
       avg(oee_pct) AS oee_pct, avg(availability_pct) AS availability_pct,
       sum(downtime_min)::BIGINT AS downtime_min, sum(throughput_qty)::BIGINT AS throughput_qty
FROM gold_plant_oee
GROUP BY GROUPING SETS ((), (plant_id), (plant_id, week), (plant_id, work_center_id), (product_id))
