SELECT work_center_id, year(date) AS year, quarter(date) AS quarter,
       (isodow(date) > 5)::BIGINT AS is_weekend, line.plant_id, line_name, asset_type,
       avg(oee_pct) AS oee_pct, sum(downtime_min)::BIGINT AS downtime_min,
       sum(throughput_qty)::BIGINT AS throughput_qty
FROM gold_plant_oee JOIN dim_work_center AS line USING (work_center_id)
WHERE date BETWEEN '2023-01-01' AND '2026-12-31'
GROUP BY ALL
