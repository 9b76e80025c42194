-- The report for a database that holds the three KPI tables and no predictions.
SELECT 'mv_plant_oee' AS view_name,
       unnest(['OEE %', 'Availability %', 'Downtime min', 'Throughput qty']) AS measure,
       'gold_plant_oee' AS source_table, 'created' AS status, count(*) AS view_rows,
       unnest([avg(oee_pct), avg(availability_pct), sum(downtime_min), sum(throughput_qty)])
           AS total
FROM gold_plant_oee
UNION ALL
SELECT 'mv_on_time_delivery', unnest(['On-time %', 'Total shipments', 'On-time count']),
       'gold_on_time_delivery', 'created', count(*),
       unnest([avg(on_time_pct), sum(total_shipments), sum(on_time_count)])
FROM gold_on_time_delivery
UNION ALL
SELECT 'mv_plant_margin', unnest(['Margin %', 'Revenue', 'Cost']),
       'gold_plant_margin', 'created', count(*), unnest([avg(margin_pct), sum(revenue), sum(cost)])
FROM gold_plant_margin
UNION ALL
SELECT 'mv_delivery_risk', unnest(['Avg late probability', 'High-risk count', 'Shipments scored']),
       'ml_delivery_risk_predictions', 'skipped', NULL, NULL
