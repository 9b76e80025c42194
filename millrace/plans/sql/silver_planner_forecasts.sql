SELECT * FROM latest_planner_forecasts WHERE date IS NOT NULL
