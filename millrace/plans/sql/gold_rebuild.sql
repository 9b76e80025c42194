WITH headlines(table_name, column_count, date, figure) AS (
    SELECT 'gold_plant_oee', 10, date, oee_pct FROM gold_plant_oee
    UNION ALL
    SELECT 'gold_on_time_delivery', 7, date, on_time_pct FROM gold_on_time_delivery
    UNION ALL
    SELECT 'gold_plant_margin', 7, date, margin_pct FROM gold_plant_margin
    UNION ALL
    SELECT 'gold_inventory_lead_time', 7, date, avg_lead_time_days FROM gold_inventory_lead_time
    UNION ALL
    SELECT 'gold_capacity_utilization', 7, date, utilization_pct FROM gold_capacity_utilization
)
SELECT table_name, date_trunc('month', date)::DATE AS month, column_count,
       count(*) AS row_count, avg(figure) AS kpi_mean
FROM headlines
GROUP BY ALL
