SELECT customer_id, program_name, avg(margin_pct) AS avg_margin_pct
FROM gold_plant_margin JOIN dim_customer USING (customer_id)
WHERE date >= '2025-10-01'
GROUP BY customer_id, program_name
ORDER BY round(avg(margin_pct), 9) NULLS FIRST, customer_id
LIMIT 10
