SELECT plant_id, plant_name, avg(oee_pct) AS avg_oee_pct,
       sum(downtime_min)::BIGINT AS total_downtime_min
FROM gold_plant_oee JOIN dim_plant USING (plant_id)
WHERE date >= '2025-10-21'
GROUP BY plant_id, plant_name
ORDER BY round(avg(oee_pct), 9), plant_id
LIMIT 10
