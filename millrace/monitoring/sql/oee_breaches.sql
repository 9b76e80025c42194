SELECT *
FROM (
    SELECT plant_id, work_center_id, avg(oee_pct) AS oee_pct
    FROM gold_plant_oee
    WHERE date >= '2025-10-21'
    GROUP BY ALL
)
WHERE round(oee_pct, 9) < 75
