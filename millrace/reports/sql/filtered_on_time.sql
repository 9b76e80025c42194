SELECT plant_id, customer_id, product_family, avg(on_time_pct) AS on_time_pct
FROM gold_on_time_delivery
WHERE date >= '2025-08-22'
GROUP BY ALL
