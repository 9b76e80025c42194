SELECT *
FROM (
    SELECT plant_id, plant_name, avg(on_time_pct) AS on_time_pct
    FROM gold_on_time_delivery JOIN dim_plant USING (plant_id)
    WHERE date >= '2025-10-21'
    GROUP BY ALL
)
WHERE round(on_time_pct, 9) < 95
ORDER BY round(on_time_pct, 9), plant_id
