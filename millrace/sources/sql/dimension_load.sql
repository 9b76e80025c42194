-- Counts for every column of every master.
WITH masters(table_name, names) AS (VALUES
    ('silver_dim_plant', ['plant_id', 'plant_name', 'region', 'country']),
    ('silver_dim_product', ['product_id', 'product_name', 'product_family', 'program_type']),
    ('silver_dim_customer', ['customer_id', 'customer_name', 'program_name']),
    ('silver_dim_supplier', ['supplier_id', 'supplier_name', 'region']),
    ('silver_dim_work_center', ['work_center_id', 'plant_id', 'line_name', 'asset_type']),
    ('silver_dim_carrier', ['carrier_id', 'carrier_name'])
), members(table_name, cells) AS (
    SELECT 'silver_dim_plant', [plant_id, plant_name, region, country] FROM dim_plant
    UNION ALL
    SELECT 'silver_dim_product', [product_id, product_name, product_family, program_type]
    FROM dim_product
    UNION ALL
    SELECT 'silver_dim_customer', [customer_id, customer_name, program_name] FROM dim_customer
    UNION ALL
    SELECT 'silver_dim_supplier', [supplier_id, supplier_name, region] FROM dim_supplier
    UNION ALL
    SELECT 'silver_dim_work_center', [work_center_id, plant_id, line_name, asset_type]
    FROM dim_work_center
    UNION ALL
    SELECT 'silver_dim_carrier', [carrier_id, carrier_name] FROM dim_carrier
), declared AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM masters
)
SELECT table_name, column_name, place::INT AS position, count(cells) AS row_count,
       count(cells) - count(cells[place]) AS null_count,
       count(DISTINCT cells[place]) AS distinct_count,
       max(length(cells[place]))::INT AS max_length
FROM declared LEFT JOIN members USING (table_name)
GROUP BY table_name, column_name, place
