SELECT plant_id, avg(utilization_pct) AS util_pct
FROM gold_capacity_utilization
WHERE date >= '2025-11-01'
GROUP BY plant_id
ORDER BY round(avg(utilization_pct), 9) DESC NULLS LAST, plant_id NULLS FIRST
