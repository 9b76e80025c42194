-- The surviving version of every shipment, dated or not.
SELECT *
FROM (SELECT * REPLACE (TRY_CAST(qty AS INT) AS qty,
                        TRY_CAST(transit_days AS INT) AS transit_days,
                        TRY_CAST(on_time AS INT) AS on_time)
      FROM bronze_shipments)
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY _ingested_at DESC, plant_id, customer_id, carrier_id, supplier_id, product_id, date,
             promised_date, delivered_date, qty, transit_days, on_time, _source_batch_id) = 1
