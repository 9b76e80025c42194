SELECT * FROM latest_plant_pnl WHERE date IS NOT NULL
