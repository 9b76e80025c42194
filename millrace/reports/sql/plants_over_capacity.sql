SELECT plant_id, avg(utilization_pct) AS util
FROM gold_capacity_utilization
WHERE date >= '2025-10-21'
GROUP BY plant_id
HAVING round(util, 9) > 100
ORDER BY round(util, 9) DESC, plant_id NULLS FIRST
