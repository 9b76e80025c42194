-- The surviving version of every plan line, dated or not.
SELECT *
FROM (SELECT * REPLACE (TRY_CAST(demand_qty AS INT) AS demand_qty) FROM bronze_planner_forecasts)
QUALIFY row_number() OVER (
    PARTITION BY forecast_id
    ORDER BY _ingested_at DESC, plant_id, product_id, customer_id, date, demand_qty, capacity_hrs,
             planned_hrs, _source_batch_id) = 1
