SELECT *
FROM (
    SELECT plant_id, product_id, customer_id, avg(margin_pct) AS margin_pct
    FROM gold_plant_margin
    WHERE date >= '2025-10-21'
    GROUP BY ALL
)
WHERE round(margin_pct, 9) < 8
