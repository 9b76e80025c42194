WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE
               AS date
)
SELECT date, date BETWEEN '2023-01-01' AND '2026-12-31' AS in_calendar,
       coalesce(events.n, 0) AS machine_events, coalesce(orders.n, 0) AS production_orders,
       coalesce(shipped.n, 0) AS shipments, coalesce(material.n, 0) AS material_availability,
       coalesce(plans.n, 0) AS planner_forecasts, coalesce(postings.n, 0) AS plant_pnl,
       coalesce(load1.n, 0) AS loaded_machine_events,
       coalesce(load2.n, 0) AS loaded_production_orders,
       coalesce(load3.n, 0) AS loaded_shipments,
       coalesce(load4.n, 0) AS loaded_material_availability,
       coalesce(load5.n, 0) AS loaded_planner_forecasts,
       coalesce(load6.n, 0) AS loaded_plant_pnl,
       year(date) AS year, quarter(date) AS quarter, month(date) AS month, weekofyear(date) AS week,
       isodow(date) AS day_of_week, (isodow(date) > 5)::BIGINT AS is_weekend
FROM days
FULL JOIN (SELECT date, count(*) AS n FROM silver_machine_events GROUP BY ALL) events USING (date)
FULL JOIN (SELECT date, count(*) AS n FROM silver_production_orders GROUP BY ALL) orders
    USING (date)
FULL JOIN (SELECT date, count(*) AS n FROM silver_shipments GROUP BY ALL) shipped USING (date)
FULL JOIN (SELECT date, count(*) AS n FROM silver_material_availability GROUP BY ALL) material
    USING (date)
FULL JOIN (SELECT date, count(*) AS n FROM silver_planner_forecasts GROUP BY ALL) plans USING (date)
FULL JOIN (SELECT date, count(*) AS n FROM silver_plant_pnl GROUP BY ALL) postings USING (date)
FULL JOIN (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
           FROM bronze_machine_events GROUP BY 1) load1 USING (date)
FULL JOIN (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
           FROM bronze_production_orders GROUP BY 1) load2 USING (date)
FULL JOIN (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
           FROM bronze_shipments GROUP BY 1) load3 USING (date)
FULL JOIN (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
           FROM bronze_material_availability GROUP BY 1) load4 USING (date)
FULL JOIN (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
           FROM bronze_planner_forecasts GROUP BY 1) load5 USING (date)
FULL JOIN (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
           FROM bronze_plant_pnl GROUP BY 1) load6 USING (date)
