SELECT * FROM latest_material_availability WHERE date IS NOT NULL
