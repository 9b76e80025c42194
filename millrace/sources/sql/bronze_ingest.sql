-- Each feed as it stands after landing under one stamp.
WITH landed AS (
    SELECT 'bronze_machine_events' AS table_name, count(*) AS row_count,
           count(DISTINCT event_id) AS key_count, min(date) AS first_date, max(date) AS last_date
    FROM bronze_machine_events
    UNION ALL
    SELECT 'bronze_production_orders', count(*), count(DISTINCT order_id), min(date), max(date)
    FROM bronze_production_orders
    UNION ALL
    SELECT 'bronze_shipments', count(*), count(DISTINCT shipment_id), min(date), max(date)
    FROM bronze_shipments
    UNION ALL
    SELECT 'bronze_material_availability', count(*), count(DISTINCT record_id), min(date), max(date)
    FROM bronze_material_availability
    UNION ALL
    SELECT 'bronze_planner_forecasts', count(*), count(DISTINCT forecast_id), min(date), max(date)
    FROM bronze_planner_forecasts
    UNION ALL
    SELECT 'bronze_plant_pnl', count(*), count(DISTINCT record_id), min(date), max(date)
    FROM bronze_plant_pnl
)
SELECT *,
       CASE WHEN row_count > 0 THEN TIMESTAMPTZ '2025-11-21 06:00:00+00' END AS ingested_at,
       CASE WHEN row_count > 0 THEN 'batch_20251121_060000' END AS source_batch_id
FROM landed
