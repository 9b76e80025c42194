SELECT *
FROM (
    SELECT plant_id, customer_id, avg(on_time_pct) AS on_time_pct
    FROM gold_on_time_delivery
    WHERE date >= '2025-10-21'
    GROUP BY ALL
)
WHERE round(on_time_pct, 9) < 95
