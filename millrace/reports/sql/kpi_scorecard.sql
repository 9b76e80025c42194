WITH figures AS (
    SELECT plant_id, plant_name, coalesce(margin, 0) AS margin_pct,
           coalesce(on_time, 0) AS on_time_pct, coalesce(oee, 0) AS oee_pct,
           coalesce(sales, 0) AS revenue
    FROM dim_plant
    LEFT JOIN (SELECT plant_id, avg(margin_pct) AS margin, sum(revenue) AS sales
               FROM gold_plant_margin WHERE date >= '2025-08-22' GROUP BY ALL) USING (plant_id)
    LEFT JOIN (SELECT plant_id, avg(on_time_pct) AS on_time
               FROM gold_on_time_delivery WHERE date >= '2025-10-21' GROUP BY ALL) USING (plant_id)
    LEFT JOIN (SELECT plant_id, avg(oee_pct) AS oee
               FROM gold_plant_oee WHERE date >= '2025-11-13' GROUP BY ALL) USING (plant_id)
), priced AS (
    SELECT *, round(revenue::DECIMAL(30, 9) * 100)::BIGINT AS cents FROM figures
)
SELECT * EXCLUDE (cents),
       margin_pct::DECIMAL(30, 9) < 9 AS below_target,
       round(margin_pct::DECIMAL(30, 9), 1) || '%' AS margin_label,
       round(on_time_pct::DECIMAL(30, 9), 1) || '%' AS on_time_label,
       round(oee_pct::DECIMAL(30, 9), 1) || '%' AS oee_label,
       format('{}${:,}.{:02d}', CASE WHEN cents < 0 THEN '-' ELSE '' END,
              abs(cents) // 100, abs(cents) % 100) AS revenue_label
FROM priced
