SELECT plant_id, avg(oee_pct) AS oee_pct, sum(downtime_min)::BIGINT AS downtime_min
FROM gold_plant_oee
WHERE date >= '2025-08-22'
GROUP BY ALL
