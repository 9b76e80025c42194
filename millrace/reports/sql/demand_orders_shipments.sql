WITH lines AS (
    SELECT plant_id, product_id, date, demand_qty FROM silver_planner_forecasts
    UNION ALL BY NAME
    SELECT plant_id, product_id, date, order_qty, planned_qty FROM silver_production_orders
    UNION ALL BY NAME
    SELECT plant_id, product_id, date, qty FROM silver_shipments
    UNION ALL BY NAME
    SELECT plant_id, product_id, date, margin_pct FROM gold_plant_margin
)
SELECT plant_id, product_id, date_trunc('month', date)::DATE AS month,
       coalesce(sum(demand_qty), 0)::BIGINT AS demand_qty,
       coalesce(sum(order_qty), 0)::BIGINT AS order_qty,
       coalesce(sum(planned_qty), 0)::BIGINT AS planned_qty,
       coalesce(sum(qty), 0)::BIGINT AS shipped_qty,
       avg(margin_pct) AS margin_pct
FROM lines
GROUP BY ALL
