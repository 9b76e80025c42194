WITH orders AS (
    SELECT plant_id, date, count(order_id) AS backlog, sum(order_qty)::BIGINT AS ordered
    FROM silver_production_orders
    GROUP BY ALL
), material AS (
    SELECT plant_id, date, avg(lead_time_days) AS lead_time, avg(available) AS availability
    FROM silver_material_availability
    GROUP BY ALL
), plans AS (
    SELECT plant_id, date, coalesce(sum(planned_hrs), 0) AS planned,
           coalesce(sum(capacity_hrs), 0) AS capacity
    FROM silver_planner_forecasts
    GROUP BY ALL
)
SELECT plant_id, date, coalesce(backlog, 0) AS order_backlog, coalesce(ordered, 0) AS order_qty_sum,
       coalesce(lead_time, 7) AS avg_lead_time, coalesce(availability, 1) AS avail_pct,
       coalesce(100 * planned / CASE capacity WHEN 0 THEN 1 ELSE capacity END, 80)
           AS utilization_pct
FROM orders
FULL JOIN material USING (plant_id, date)
FULL JOIN plans USING (plant_id, date)
WHERE plant_id IS NOT NULL
