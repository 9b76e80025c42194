-- The surviving version of every posting, dated or not.
SELECT *
FROM bronze_plant_pnl
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY _ingested_at DESC, plant_id, product_id, customer_id, date, revenue, cost, margin_pct,
             _source_batch_id) = 1
