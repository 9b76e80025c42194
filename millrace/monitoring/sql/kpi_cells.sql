-- Every cell of the five KPI tables, as text and, in a numeric column, as a number.
WITH cells AS (
    SELECT 'gold_plant_oee' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_plant_oee)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_on_time_delivery', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_on_time_delivery)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_plant_margin', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_plant_margin)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_inventory_lead_time', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_inventory_lead_time)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_capacity_utilization', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_capacity_utilization)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, true AS is_cell, value,
       CASE WHEN kind IN ('integer', 'double') THEN value::DOUBLE END AS number
FROM cells JOIN kpi_columns USING (table_name, column_name)
