SELECT *,
       CASE WHEN downtime_min IS NULL THEN 0
            ELSE least(100, greatest(0,
                100 - 100::DOUBLE * downtime_min / greatest(coalesce(total_min, 1), 1)))
       END AS availability_pct,
       availability_pct AS oee_pct,
       weekofyear(date)::INT AS week
FROM (
    SELECT plant_id, work_center_id, product_id, date,
           sum(duration_min)::BIGINT AS total_min,
           count(*) FILTER (state = 'down') AS downtime_events,
           sum(CASE WHEN state = 'down' THEN duration_min ELSE 0 END)::BIGINT AS downtime_min,
           sum(throughput_qty)::BIGINT AS throughput_qty,
           count(*) AS event_count
    FROM silver_machine_events
    GROUP BY ALL
)
