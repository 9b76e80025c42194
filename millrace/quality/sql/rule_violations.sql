SELECT table_name, record_key, rule,
       CASE rule WHEN 'valid_date' THEN 'drop' ELSE 'warn' END AS action,
       plant_id, date, source_batch_id
FROM rule_outcomes
WHERE holds IS NOT TRUE
