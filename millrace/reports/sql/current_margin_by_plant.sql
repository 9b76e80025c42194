SELECT plant_id, plant_name, region, avg(margin_pct) AS avg_margin_pct
FROM gold_plant_margin JOIN dim_plant USING (plant_id)
WHERE date >= '2025-08-22'
GROUP BY plant_id, plant_name, region
ORDER BY round(avg(margin_pct), 9) NULLS FIRST, plant_id
