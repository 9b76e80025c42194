SELECT * FROM latest_production_orders WHERE date IS NOT NULL
