SELECT * FROM filtered_oee
ORDER BY round(oee_pct, 9), plant_id NULLS FIRST
LIMIT 15
