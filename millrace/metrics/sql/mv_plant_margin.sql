SELECT CASE grouping(plant_id, product_id, date)
           WHEN 7 THEN 'all' WHEN 3 THEN 'plant' WHEN 5 THEN 'product_customer' WHEN 6 THEN 'date'
       END AS grain,
       plant_id, product_id, customer_id, date,
       avg(margin_pct) AS margin_pct, sum(revenue) AS revenue, sum(cost) AS cost
FROM gold_plant_margin
GROUP BY GROUPING SETS ((), (plant_id), (product_id, customer_id), (date))
