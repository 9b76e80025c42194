SELECT shipment_id, plant_id, customer_id, carrier_id, date,
       (on_time IS NOT DISTINCT FROM 0)::INT AS late, (isodow(date) - 1)::INT AS day_of_week,
       month(date)::INT AS month, coalesce(qty, 0) AS qty,
       coalesce(order_backlog, 0) AS order_backlog, coalesce(order_qty_sum, 0) AS order_qty_sum,
       coalesce(avg_lead_time, 7) AS avg_lead_time, coalesce(avail_pct, 1) AS avail_pct,
       coalesce(utilization_pct, 80) AS utilization_pct
FROM silver_shipments LEFT JOIN plant_day_strain USING (plant_id, date)
