-- The surviving version of every production order, dated or not.
SELECT *
FROM (SELECT * REPLACE (TRY_CAST(order_qty AS INT) AS order_qty,
                        TRY_CAST(planned_qty AS INT) AS planned_qty)
      FROM bronze_production_orders)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY _ingested_at DESC, plant_id, product_id, customer_id, date, order_qty, planned_qty,
             status, _source_batch_id) = 1
