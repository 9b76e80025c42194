SELECT plant_id, work_center_id, plant_name, sum(downtime_min)::BIGINT AS downtime_min
FROM gold_plant_oee JOIN dim_plant USING (plant_id)
WHERE date >= '2025-10-21'
GROUP BY plant_id, work_center_id, plant_name
ORDER BY sum(downtime_min) DESC NULLS LAST, plant_id, work_center_id NULLS FIRST
LIMIT 10
