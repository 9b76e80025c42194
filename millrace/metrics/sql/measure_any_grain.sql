SELECT region, product_family, program_name, date_trunc('quarter', date)::DATE AS quarter,
       avg(margin_pct) AS margin_pct, sum(revenue) AS revenue, sum(cost) AS cost
FROM gold_plant_margin
JOIN dim_plant USING (plant_id)
JOIN dim_product USING (product_id)
JOIN dim_customer USING (customer_id)
WHERE program_type IN ('EV', 'ADAS')
GROUP BY ALL
