SELECT plant_id, work_center_id, count(*) FILTER (state = 'down') AS stops,
       sum(minutes) FILTER (state IS DISTINCT FROM 'down') / nullif(stops, 0) AS min_between_stops,
       avg(minutes) FILTER (state = 'down') AS min_per_stop
FROM (SELECT *, CASE WHEN duration_min >= 0 THEN duration_min END AS minutes
      FROM silver_machine_events)
WHERE date >= '2025-08-22'
GROUP BY plant_id, work_center_id
