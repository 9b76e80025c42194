SELECT (SELECT avg(on_time_pct) FROM on_time_detail) AS on_time_pct,
       (SELECT avg(margin_pct) FROM margin_detail) AS margin_pct,
       (SELECT avg(avg_lead_time_days) FROM inventory_detail) AS avg_lead_time_days
