SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY choice NULLS FIRST)::INT AS position,
       choice
FROM (
    SELECT 'plant_list' AS list_name, plant_id AS choice FROM gold_plant_oee
    UNION
    SELECT 'product_family_list', product_family FROM gold_on_time_delivery
)
