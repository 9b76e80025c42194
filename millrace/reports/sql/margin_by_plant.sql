SELECT * FROM filtered_margin
ORDER BY round(margin_pct, 9) NULLS FIRST, plant_id NULLS FIRST
LIMIT 15
