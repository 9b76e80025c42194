-- The surviving version of every material receipt, dated or not.
SELECT *
FROM (SELECT * REPLACE (TRY_CAST(asn_qty AS INT) AS asn_qty,
                        TRY_CAST(received_qty AS INT) AS received_qty,
                        TRY_CAST(lead_time_days AS INT) AS lead_time_days,
                        TRY_CAST(available AS INT) AS available)
      FROM bronze_material_availability)
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY _ingested_at DESC, plant_id, supplier_id, product_id, date, asn_qty, received_qty,
             lead_time_days, available, _source_batch_id) = 1
