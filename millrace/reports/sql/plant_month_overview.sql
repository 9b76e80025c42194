WITH days AS (
    SELECT plant_id, date, oee_pct, downtime_min FROM gold_plant_oee
    UNION ALL BY NAME
    SELECT plant_id, date, on_time_pct, total_shipments FROM gold_on_time_delivery
    UNION ALL BY NAME
    SELECT plant_id, date, margin_pct, revenue FROM gold_plant_margin
    UNION ALL BY NAME
    SELECT plant_id, date, avg_lead_time_days, received_qty FROM gold_inventory_lead_time
    UNION ALL BY NAME
    SELECT plant_id, date, utilization_pct, demand_qty FROM gold_capacity_utilization
)
SELECT plant_id, date_trunc('month', date)::DATE AS month, plant_name, region,
       avg(oee_pct) AS oee_pct, sum(downtime_min)::BIGINT AS downtime_min,
       avg(on_time_pct) AS on_time_pct, sum(total_shipments)::BIGINT AS total_shipments,
       avg(margin_pct) AS margin_pct, sum(revenue) AS revenue,
       avg(avg_lead_time_days) AS avg_lead_time_days, sum(received_qty)::BIGINT AS received_qty,
       avg(utilization_pct) AS utilization_pct, sum(demand_qty)::BIGINT AS demand_qty
FROM days LEFT JOIN dim_plant USING (plant_id)
GROUP BY ALL
