SELECT *,
       CASE WHEN capacity_hrs > 0 THEN 100 * planned_hrs / capacity_hrs ELSE 0 END
           AS utilization_pct
FROM (
    SELECT plant_id, product_id, date, sum(demand_qty)::BIGINT AS demand_qty,
           sum(capacity_hrs) AS capacity_hrs, sum(planned_hrs) AS planned_hrs
    FROM silver_planner_forecasts
    GROUP BY ALL
)
