SELECT product_id, sum(demand_qty)::BIGINT AS demand, sum(capacity_hrs) AS capacity_hrs
FROM silver_planner_forecasts
WHERE date >= '2025-10-01'
GROUP BY product_id
ORDER BY demand DESC NULLS LAST, product_id NULLS FIRST
LIMIT 10
