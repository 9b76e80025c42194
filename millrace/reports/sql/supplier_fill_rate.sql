SELECT supplier_id, date_trunc('month', date)::DATE AS month, supplier_name, count(*) AS receipts,
       count(*) FILTER (shortfall > 0) AS short_receipts,
       100 - 100::DOUBLE * sum(shortfall) / sum(asn_qty) FILTER (shortfall IS NOT NULL)
           AS fill_rate_pct,
       avg(lead_time_days) AS avg_lead_days, stddev_samp(lead_time_days) AS lead_days_stddev
FROM (
    SELECT *, CASE WHEN asn_qty > 0 AND received_qty >= 0
                   THEN greatest(asn_qty - received_qty, 0) END AS shortfall
    FROM silver_material_availability
)
LEFT JOIN dim_supplier USING (supplier_id)
GROUP BY ALL
