-- The surviving version of every machine event, dated or not.
SELECT *
FROM (SELECT * REPLACE (TRY_CAST(duration_min AS INT) AS duration_min,
                        TRY_CAST(throughput_qty AS INT) AS throughput_qty)
      FROM bronze_machine_events)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at DESC, plant_id, work_center_id, product_id, date, event_ts, state,
             duration_min, throughput_qty, _source_batch_id) = 1
