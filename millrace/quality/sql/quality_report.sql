WITH declared AS (
    SELECT table_name, unnest(own_rules || ['valid_plant_id', 'valid_date']) AS rule
    FROM (VALUES
        ('silver_machine_events', ['valid_event_ts']),
        ('silver_production_orders', ['valid_order_id', 'order_qty_non_neg']),
        ('silver_shipments', ['valid_shipment_id', 'qty_non_neg']),
        ('silver_material_availability', ['lead_time_non_neg']),
        ('silver_planner_forecasts', ['demand_non_neg']),
        ('silver_plant_pnl', ['margin_reasonable'])
    ) AS clean(table_name, own_rules)
    UNION ALL
    SELECT 'gold_plant_oee', 'oee_in_range'
), outcomes AS (
    SELECT table_name, rule, holds IS TRUE AS holds FROM rule_outcomes
    UNION ALL
    SELECT 'gold_plant_oee', 'oee_in_range', (oee_pct BETWEEN 0 AND 100) IS TRUE FROM gold_plant_oee
)
SELECT table_name, rule, CASE rule WHEN 'valid_date' THEN 'drop' ELSE 'warn' END AS action,
       count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed
FROM declared LEFT JOIN outcomes USING (table_name, rule)
GROUP BY table_name, rule
