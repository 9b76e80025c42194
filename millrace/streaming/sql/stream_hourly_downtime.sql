SELECT plant_id, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start,
       count(*) AS event_count, count(*) FILTER (state = 'down') AS downtime_events,
       coalesce(sum(duration_min) FILTER (state = 'down'), 0)::BIGINT AS downtime_min,
       coalesce(sum(throughput_qty), 0)::BIGINT AS throughput_qty
FROM silver_machine_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
