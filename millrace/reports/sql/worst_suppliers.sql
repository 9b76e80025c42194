SELECT *
FROM (
    SELECT supplier_id, supplier_name, avg(avg_lead_time_days) AS avg_lead_days,
           avg(availability_pct) AS availability_pct
    FROM gold_inventory_lead_time JOIN dim_supplier USING (supplier_id)
    WHERE date >= '2025-08-22'
    GROUP BY ALL
)
ORDER BY round(availability_pct, 9) NULLS FIRST, round(avg_lead_days, 9) DESC NULLS LAST,
         supplier_id
LIMIT 10
