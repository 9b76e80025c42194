SELECT (SELECT avg(margin_pct) FROM gold_plant_margin WHERE date >= '2025-08-22') AS avg_margin_pct,
       (SELECT avg(on_time_pct) FROM gold_on_time_delivery WHERE date >= '2025-10-21')
           AS on_time_pct,
       (SELECT avg(oee_pct) FROM gold_plant_oee WHERE date >= '2025-11-13') AS avg_oee_pct
