-- The 40 columns of the five KPI tables and the kind of value each holds.
SELECT table_name, column_name,
       CASE WHEN column_name = 'date' THEN 'date'
            WHEN regexp_matches(column_name, '_(id|family)$') THEN 'text'
            WHEN regexp_matches(column_name, '(_pct|_hrs|_days|revenue|cost)$') THEN 'double'
            ELSE 'integer'
       END AS kind
FROM (
    SELECT table_name, unnest(['plant_id', 'date'] || further) AS column_name
    FROM (VALUES
        ('gold_plant_oee',
         ['work_center_id', 'product_id', 'total_min', 'downtime_events', 'downtime_min',
          'throughput_qty', 'event_count', 'availability_pct', 'oee_pct', 'week']),
        ('gold_on_time_delivery',
         ['customer_id', 'product_family', 'total_shipments', 'on_time_count', 'on_time_pct']),
        ('gold_plant_margin', ['product_id', 'customer_id', 'revenue', 'cost', 'margin_pct']),
        ('gold_inventory_lead_time',
         ['supplier_id', 'asn_qty', 'received_qty', 'avg_lead_time_days', 'availability_pct']),
        ('gold_capacity_utilization',
         ['product_id', 'demand_qty', 'capacity_hrs', 'planned_hrs', 'utilization_pct'])
    ) AS kpis(table_name, further)
)
