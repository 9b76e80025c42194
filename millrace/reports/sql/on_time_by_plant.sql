SELECT *
FROM (
    SELECT plant_id, avg(on_time_pct) AS on_time_pct
    FROM gold_on_time_delivery
    WHERE date >= '2025-08-22'
    GROUP BY ALL
)
ORDER BY round(on_time_pct, 9) NULLS FIRST, plant_id NULLS FIRST
LIMIT 15
