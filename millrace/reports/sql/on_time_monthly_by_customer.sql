SELECT customer_name, to_timestamp(epoch(date_trunc('month', date))) AS month,
       avg(on_time_pct) AS on_time_pct
FROM gold_on_time_delivery JOIN dim_customer USING (customer_id)
WHERE date >= '2025-05-24'
GROUP BY ALL
ORDER BY customer_name NULLS FIRST, month
