-- One row per surviving record and rule of its table.
WITH records(table_name, record_key, plant_id, date, source_batch_id, own_rules) AS (
    SELECT 'silver_machine_events', event_id, plant_id, date, _source_batch_id,
           [{rule: 'valid_event_ts', holds: event_ts IS NOT NULL}]
    FROM latest_machine_events
    UNION ALL
    SELECT 'silver_production_orders', order_id, plant_id, date, _source_batch_id,
           [{rule: 'valid_order_id', holds: order_id IS NOT NULL},
            {rule: 'order_qty_non_neg', holds: order_qty >= 0}]
    FROM latest_production_orders
    UNION ALL
    SELECT 'silver_shipments', shipment_id, plant_id, date, _source_batch_id,
           [{rule: 'valid_shipment_id', holds: shipment_id IS NOT NULL},
            {rule: 'qty_non_neg', holds: qty >= 0}]
    FROM latest_shipments
    UNION ALL
    SELECT 'silver_material_availability', record_id, plant_id, date, _source_batch_id,
           [{rule: 'lead_time_non_neg', holds: lead_time_days >= 0}]
    FROM latest_material_availability
    UNION ALL
    SELECT 'silver_planner_forecasts', forecast_id, plant_id, date, _source_batch_id,
           [{rule: 'demand_non_neg', holds: demand_qty >= 0}]
    FROM latest_planner_forecasts
    UNION ALL
    SELECT 'silver_plant_pnl', record_id, plant_id, date, _source_batch_id,
           [{rule: 'margin_reasonable', holds: abs(margin_pct) <= 100}]
    FROM latest_plant_pnl
)
SELECT * EXCLUDE (own_rules),
       unnest(own_rules || [{rule: 'valid_plant_id', holds: plant_id IS NOT NULL},
                            {rule: 'valid_date', holds: date IS NOT NULL}], recursive := true)
FROM records
