SELECT plant_id, avg(margin_pct) AS margin_pct, sum(revenue) AS revenue
FROM gold_plant_margin
WHERE date >= '2025-08-22'
GROUP BY ALL
