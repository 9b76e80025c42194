SELECT carrier_id, date_trunc('month', date)::DATE AS month, carrier_name,
       count(*) AS total_shipments, 100::DOUBLE * sum(on_time) / count(*) AS on_time_pct,
       avg(transit_days) AS avg_transit_days
FROM silver_shipments LEFT JOIN dim_carrier USING (carrier_id)
GROUP BY ALL
