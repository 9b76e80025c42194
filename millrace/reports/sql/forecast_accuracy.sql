WITH products AS (
    SELECT plant_id, date_trunc('month', date)::DATE AS month,
           sum(planned) AS planned, sum(ordered) AS ordered
    FROM (
        SELECT plant_id, product_id, date, coalesce(demand_qty, 0) AS planned, 0 AS ordered
        FROM silver_planner_forecasts
        UNION ALL
        SELECT plant_id, product_id, date, 0, coalesce(order_qty, 0) FROM silver_production_orders
    )
    WHERE date < '2025-11-01'
    GROUP BY plant_id, product_id, month
)
SELECT plant_id, month, sum(planned)::BIGINT AS demand_qty, sum(ordered)::BIGINT AS order_qty,
       CASE WHEN order_qty > 0 THEN 100::DOUBLE * sum(abs(planned - ordered)) / order_qty END
           AS error_pct,
       CASE WHEN order_qty > 0 THEN 100::DOUBLE * demand_qty / order_qty - 100 END AS bias_pct
FROM products
GROUP BY plant_id, month
