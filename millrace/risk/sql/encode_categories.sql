SELECT shipment_id, plant_id, customer_id, carrier_id,
       (dense_rank() OVER (ORDER BY coalesce(plant_id, 'None')) - 1)::INT AS plant_enc,
       (dense_rank() OVER (ORDER BY coalesce(customer_id, 'None')) - 1)::INT AS customer_enc,
       (dense_rank() OVER (ORDER BY coalesce(carrier_id, 'None')) - 1)::INT AS carrier_enc
FROM silver_shipments
