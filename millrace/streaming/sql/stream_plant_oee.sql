SELECT * FROM gold_plant_oee
