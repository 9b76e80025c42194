WITH typed AS (
    SELECT order_id, _ingested_at, plant_id, product_id, customer_id, date,
           TRY_CAST(order_qty AS INTEGER) AS order_qty,
           TRY_CAST(planned_qty AS INTEGER) AS planned_qty, status
    FROM bronze_production_orders
), versions AS (
    SELECT DISTINCT ON (order_id, _ingested_at) * FROM typed ORDER BY ALL
), numbered AS (
    -- The two counters stay the same distance apart for as long as the values do not change.
    SELECT *, lead(_ingested_at) OVER (PARTITION BY order_id ORDER BY _ingested_at) AS next_at,
           row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at)
           - row_number() OVER (PARTITION BY order_id, plant_id, product_id, customer_id, date,
                                order_qty, planned_qty, status ORDER BY _ingested_at) AS stretch
    FROM versions
)
SELECT order_id, min(_ingested_at) AS valid_from, last(next_at ORDER BY _ingested_at) AS valid_to,
       plant_id, product_id, customer_id, date, order_qty, planned_qty, status
FROM numbered
WHERE date IS NOT NULL
GROUP BY order_id, stretch, plant_id, product_id, customer_id, date, order_qty, planned_qty, status
