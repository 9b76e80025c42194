SELECT * FROM latest_shipments WHERE date IS NOT NULL
