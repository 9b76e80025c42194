SELECT * FROM gold_inventory_lead_time WHERE date BETWEEN '2024-10-01' AND '2025-09-30'
