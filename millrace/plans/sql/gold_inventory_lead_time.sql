SELECT plant_id, supplier_id, date,
       sum(asn_qty)::BIGINT AS asn_qty, sum(received_qty)::BIGINT AS received_qty,
       avg(lead_time_days) AS avg_lead_time_days, avg(available) AS availability_pct
FROM silver_material_availability
GROUP BY ALL
