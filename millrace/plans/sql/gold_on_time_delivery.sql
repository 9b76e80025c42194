SELECT plant_id, customer_id, coalesce(dim_product.product_family, 'Unknown') AS product_family,
       date, count(*) AS total_shipments, sum(on_time)::BIGINT AS on_time_count,
       100::DOUBLE * sum(on_time) / count(*) AS on_time_pct
FROM silver_shipments LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
