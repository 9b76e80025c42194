SELECT plant_id, plant_name, sum(received_qty)::BIGINT AS received_qty,
       avg(avg_lead_time_days) AS avg_lead_time_days
FROM gold_inventory_lead_time JOIN dim_plant USING (plant_id)
WHERE date >= '2025-08-22'
GROUP BY plant_id, plant_name
ORDER BY sum(received_qty) DESC NULLS LAST, plant_id
