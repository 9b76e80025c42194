SELECT date, plant_id, avg(oee_pct) AS oee_pct
FROM gold_plant_oee
WHERE date >= '2025-08-22'
GROUP BY ALL
ORDER BY date, plant_id NULLS FIRST
