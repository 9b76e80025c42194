WITH cells AS (
    SELECT *, false AS now FROM earlier_kpi_cells UNION ALL SELECT *, true FROM kpi_cells
), described AS (
    SELECT table_name, column_name,
           count(*) FILTER (NOT now) AS baseline_rows, count(*) FILTER (now) AS current_rows,
           avg((number IS NULL)::INT) FILTER (NOT now) AS baseline_null_rate,
           avg((number IS NULL)::INT) FILTER (now) AS current_null_rate,
           avg(number) FILTER (NOT now) AS baseline_mean, avg(number) FILTER (now) AS current_mean,
           min(number) FILTER (NOT now) AS lo, max(number) FILTER (NOT now) AS hi
    FROM kpi_columns LEFT JOIN cells USING (table_name, column_name)
    WHERE kind IN ('integer', 'double')
    GROUP BY ALL
), scaled AS (
    SELECT *, round(10 * (number - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END, 9) AS z
    FROM cells JOIN described USING (table_name, column_name)
    WHERE lo IS NOT NULL AND current_rows > 0
), shares AS (
    SELECT table_name, column_name,
           greatest(count(*) FILTER (now) / current_rows, 1e-6) AS p,
           greatest(count(*) FILTER (NOT now) / baseline_rows, 1e-6) AS q
    FROM scaled
    GROUP BY table_name, column_name, current_rows, baseline_rows,
             CASE WHEN z < 0 THEN -1 WHEN z > 10 THEN 11 WHEN z = 10 THEN 9 ELSE floor(z) END
), indexes AS (
    SELECT table_name, column_name, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
)
SELECT * EXCLUDE (lo, hi) FROM described LEFT JOIN indexes USING (table_name, column_name)
