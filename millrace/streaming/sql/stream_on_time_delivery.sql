SELECT * FROM gold_on_time_delivery
