WITH facts AS (
    SELECT 'silver_machine_events' AS table_name, plant_id,
           [plant_id, product_id, work_center_id] AS ids
    FROM silver_machine_events
    UNION ALL
    SELECT 'silver_production_orders', plant_id, [plant_id, product_id, customer_id]
    FROM silver_production_orders
    UNION ALL
    SELECT 'silver_shipments', plant_id,
           [plant_id, product_id, customer_id, supplier_id, carrier_id]
    FROM silver_shipments
    UNION ALL
    SELECT 'silver_material_availability', plant_id, [plant_id, product_id, supplier_id]
    FROM silver_material_availability
    UNION ALL
    SELECT 'silver_planner_forecasts', plant_id, [plant_id, product_id, customer_id]
    FROM silver_planner_forecasts
    UNION ALL
    SELECT 'silver_plant_pnl', plant_id, [plant_id, product_id, customer_id] FROM silver_plant_pnl
), declared AS (
    SELECT table_name, unnest(['plant_id', 'product_id'] || further) AS column_name,
           unnest(range(1, len(further) + 3)) AS place
    FROM (VALUES
        ('silver_machine_events', ['work_center_id']),
        ('silver_production_orders', ['customer_id']),
        ('silver_shipments', ['customer_id', 'supplier_id', 'carrier_id']),
        ('silver_material_availability', ['supplier_id']),
        ('silver_planner_forecasts', ['customer_id']),
        ('silver_plant_pnl', ['customer_id'])
    ) AS clean(table_name, further)
), cells AS (
    SELECT table_name, column_name, ids IS NOT NULL AS is_row, ids[place] AS id, plant_id
    FROM declared LEFT JOIN facts USING (table_name)
), members(master_column, member, home_plant) AS (
    SELECT 'work_center_id', work_center_id, plant_id FROM dim_work_center
    UNION ALL SELECT 'plant_id', plant_id, NULL FROM dim_plant
    UNION ALL SELECT 'product_id', product_id, NULL FROM dim_product
    UNION ALL SELECT 'customer_id', customer_id, NULL FROM dim_customer
    UNION ALL SELECT 'supplier_id', supplier_id, NULL FROM dim_supplier
    UNION ALL SELECT 'carrier_id', carrier_id, NULL FROM dim_carrier
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND id IS NULL) AS null_rows,
       count(id) FILTER (member IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (member IS NULL) AS orphan_values,
       CASE WHEN column_name = 'work_center_id' THEN count(*) FILTER (plant_id <> home_plant) END
           AS wrong_plant_rows
FROM cells LEFT JOIN members ON column_name = master_column AND id = member
GROUP BY table_name, column_name
