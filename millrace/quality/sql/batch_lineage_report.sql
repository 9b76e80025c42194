WITH loaded(table_name, source_batch_id, loaded_at, date) AS (
    SELECT 'bronze_machine_events', _source_batch_id, _ingested_at, date FROM bronze_machine_events
    UNION ALL
    SELECT 'bronze_production_orders', _source_batch_id, _ingested_at, date
    FROM bronze_production_orders
    UNION ALL
    SELECT 'bronze_shipments', _source_batch_id, _ingested_at, date FROM bronze_shipments
    UNION ALL
    SELECT 'bronze_material_availability', _source_batch_id, _ingested_at, date
    FROM bronze_material_availability
    UNION ALL
    SELECT 'bronze_planner_forecasts', _source_batch_id, _ingested_at, date
    FROM bronze_planner_forecasts
    UNION ALL
    SELECT 'bronze_plant_pnl', _source_batch_id, _ingested_at, date FROM bronze_plant_pnl
), survived(table_name, source_batch_id, date) AS (
    SELECT 'bronze_machine_events', _source_batch_id, date FROM latest_machine_events
    UNION ALL
    SELECT 'bronze_production_orders', _source_batch_id, date FROM latest_production_orders
    UNION ALL
    SELECT 'bronze_shipments', _source_batch_id, date FROM latest_shipments
    UNION ALL
    SELECT 'bronze_material_availability', _source_batch_id, date FROM latest_material_availability
    UNION ALL
    SELECT 'bronze_planner_forecasts', _source_batch_id, date FROM latest_planner_forecasts
    UNION ALL
    SELECT 'bronze_plant_pnl', _source_batch_id, date FROM latest_plant_pnl
), loads AS (
    SELECT table_name, source_batch_id, max(loaded_at) AS ingested_at, count(*) AS loaded_rows,
           max(make_timestamp(epoch_us(loaded_at))::DATE - date)::INT AS max_delay_days
    FROM loaded
    GROUP BY ALL
), fates AS (
    SELECT table_name, source_batch_id, count(*) AS survivors, count(date) AS dated
    FROM survived
    GROUP BY ALL
)
SELECT table_name, source_batch_id, ingested_at, loaded_rows,
       coalesce(dated, 0) AS current_rows, coalesce(survivors - dated, 0) AS dropped_rows,
       loaded_rows - coalesce(survivors, 0) AS superseded_rows, max_delay_days
FROM loads LEFT JOIN fates USING (table_name, source_batch_id)
