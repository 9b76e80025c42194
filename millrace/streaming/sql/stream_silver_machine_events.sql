SELECT * FROM silver_machine_events
