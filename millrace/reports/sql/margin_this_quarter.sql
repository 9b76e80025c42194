SELECT plant_id, plant_name, avg(margin_pct) AS avg_margin_pct
FROM gold_plant_margin JOIN dim_plant USING (plant_id)
WHERE date >= '2025-10-01'
GROUP BY plant_id, plant_name
ORDER BY round(avg(margin_pct), 9) DESC NULLS LAST, plant_id
