-- Walks the days one at a time, in hundredths of an hour.
WITH RECURSIVE days AS (
    SELECT plant_id, product_id, date,
           round(greatest(coalesce(capacity_hrs, 0), 0)::DECIMAL(30, 9) * 100)::BIGINT AS capacity,
           round(greatest(coalesce(planned_hrs, 0), 0)::DECIMAL(30, 9) * 100)::BIGINT AS planned,
           dense_rank() OVER (ORDER BY plant_id, product_id) AS series,
           row_number() OVER (PARTITION BY plant_id, product_id ORDER BY date) AS day_number
    FROM gold_capacity_utilization
), walk(series, day_number, built, carried) AS (
    SELECT DISTINCT series, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM days
    UNION ALL
    SELECT days.series, days.day_number, least(planned + carried, capacity),
           greatest(planned + carried - capacity, 0)
    FROM walk JOIN days ON days.series = walk.series AND days.day_number = walk.day_number + 1
)
SELECT plant_id, product_id, date, capacity / 100 AS capacity_hrs, planned / 100 AS planned_hrs,
       built / 100 AS built_hrs, carried / 100 AS carried_hrs
FROM days JOIN walk USING (series, day_number)
