SELECT plant_id, product_id, customer_id, date,
       sum(revenue) AS revenue, sum(cost) AS cost, avg(margin_pct) AS margin_pct
FROM silver_plant_pnl
GROUP BY ALL
