SELECT CASE grouping(plant_id, customer_id, date)
           WHEN 7 THEN 'all' WHEN 3 THEN 'plant' WHEN 5 THEN 'customer_family' WHEN 6 THEN 'date'
       END AS grain,
       plant_id, customer_id, product_family, date, avg(on_time_pct) AS on_time_pct,
       sum(total_shipments)::BIGINT AS total_shipments, sum(on_time_count)::BIGINT AS on_time_count
FROM gold_on_time_delivery
GROUP BY GROUPING SETS ((), (plant_id), (customer_id, product_family), (date))
