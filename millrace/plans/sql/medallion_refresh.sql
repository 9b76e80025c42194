-- Where every input row of the clean and KPI tables went.
WITH clean(table_name, input_rows, key_count, output_rows, flawless_rows) AS (
    SELECT 'silver_machine_events', (SELECT count(*) FROM bronze_machine_events),
           count(*), count(date), count(date) FILTER (plant_id IS NOT NULL AND event_ts IS NOT NULL)
    FROM latest_machine_events
    UNION ALL
    SELECT 'silver_production_orders', (SELECT count(*) FROM bronze_production_orders),
           count(*), count(date),
           count(date) FILTER (plant_id IS NOT NULL AND order_id IS NOT NULL AND order_qty >= 0)
    FROM latest_production_orders
    UNION ALL
    SELECT 'silver_shipments', (SELECT count(*) FROM bronze_shipments),
           count(*), count(date),
           count(date) FILTER (plant_id IS NOT NULL AND shipment_id IS NOT NULL AND qty >= 0)
    FROM latest_shipments
    UNION ALL
    SELECT 'silver_material_availability', (SELECT count(*) FROM bronze_material_availability),
           count(*), count(date), count(date) FILTER (plant_id IS NOT NULL AND lead_time_days >= 0)
    FROM latest_material_availability
    UNION ALL
    SELECT 'silver_planner_forecasts', (SELECT count(*) FROM bronze_planner_forecasts),
           count(*), count(date), count(date) FILTER (plant_id IS NOT NULL AND demand_qty >= 0)
    FROM latest_planner_forecasts
    UNION ALL
    SELECT 'silver_plant_pnl', (SELECT count(*) FROM bronze_plant_pnl),
           count(*), count(date),
           count(date) FILTER (plant_id IS NOT NULL AND abs(margin_pct) <= 100)
    FROM latest_plant_pnl
)
SELECT table_name, input_rows, input_rows - key_count AS superseded_rows,
       key_count - output_rows AS dropped_rows, output_rows,
       output_rows - flawless_rows AS warned_rows
FROM clean
UNION ALL
SELECT 'gold_plant_oee', (SELECT count(*) FROM silver_machine_events), 0, 0, count(*),
       count(*) - count(*) FILTER (oee_pct BETWEEN 0 AND 100)
FROM gold_plant_oee
UNION ALL
SELECT 'gold_on_time_delivery', (SELECT count(*) FROM silver_shipments), 0, 0, count(*), 0
FROM gold_on_time_delivery
UNION ALL
SELECT 'gold_plant_margin', (SELECT count(*) FROM silver_plant_pnl), 0, 0, count(*), 0
FROM gold_plant_margin
UNION ALL
SELECT 'gold_inventory_lead_time', (SELECT count(*) FROM silver_material_availability), 0, 0,
       count(*), 0
FROM gold_inventory_lead_time
UNION ALL
SELECT 'gold_capacity_utilization', (SELECT count(*) FROM silver_planner_forecasts), 0, 0,
       count(*), 0
FROM gold_capacity_utilization
