-- A clean row always has a date, so a null date means that the side has no row.
SELECT coalesce(is_now.order_id, was.order_id) AS order_id,
       CASE WHEN was.date IS NULL THEN 'insert'
            WHEN is_now.date IS NULL THEN 'delete'
            WHEN was._ingested_at <> is_now._ingested_at THEN 'update'
            ELSE 'keep'
       END AS action,
       is_now.plant_id, is_now.date, is_now.order_qty, is_now.status, is_now._ingested_at
FROM earlier_silver_production_orders AS was
FULL JOIN silver_production_orders AS is_now ON was.order_id IS NOT DISTINCT FROM is_now.order_id
