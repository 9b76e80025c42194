SELECT plant_id, product_id, customer_id, date,
       CASE WHEN bool_and(now) THEN 'added' WHEN bool_or(now) THEN 'both' ELSE 'removed' END
           AS presence,
       max(revenue) FILTER (NOT now) AS old_revenue, max(revenue) FILTER (now) AS revenue,
       max(cost) FILTER (now) AS cost, max(margin_pct) FILTER (now) AS margin_pct
FROM (
    SELECT *, false AS now FROM earlier_gold_plant_margin
    UNION ALL
    SELECT *, true FROM gold_plant_margin
)
GROUP BY plant_id, product_id, customer_id, date
