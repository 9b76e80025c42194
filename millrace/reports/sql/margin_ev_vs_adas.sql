SELECT program_type, avg(margin_pct) AS avg_margin_pct
FROM gold_plant_margin JOIN dim_product USING (product_id)
WHERE date >= '2025-08-22' AND program_type IN ('EV', 'ADAS')
GROUP BY program_type
ORDER BY round(avg(margin_pct), 9) NULLS FIRST, program_type
