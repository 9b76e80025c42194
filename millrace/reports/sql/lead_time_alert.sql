SELECT *
FROM (
    SELECT plant_id, supplier_id, avg(avg_lead_time_days) AS avg_lead_days,
           avg(availability_pct) AS avail_pct
    FROM gold_inventory_lead_time
    WHERE date >= '2025-10-21'
    GROUP BY ALL
)
WHERE round(avg_lead_days, 9) > 14 OR round(avail_pct, 9) < 0.9
ORDER BY round(avg_lead_days, 9) DESC NULLS LAST, plant_id NULLS FIRST, supplier_id NULLS FIRST
LIMIT 10
