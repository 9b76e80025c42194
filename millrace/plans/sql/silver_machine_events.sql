SELECT * FROM latest_machine_events WHERE date IS NOT NULL
