WITH categories AS (
    SELECT table_name, column_name, count(*) FILTER (NOT now) AS was, count(*) FILTER (now) AS has
    FROM (SELECT *, false AS now FROM earlier_kpi_cells UNION ALL SELECT *, true FROM kpi_cells)
    GROUP BY table_name, column_name, value
), shares AS (
    SELECT *, greatest(has / nullif(sum(has) OVER same_column, 0), 1e-6) AS p,
           greatest(was / nullif(sum(was) OVER same_column, 0), 1e-6) AS q
    FROM categories
    WINDOW same_column AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, coalesce(sum(was), 0)::BIGINT AS baseline_rows,
       coalesce(sum(has), 0)::BIGINT AS current_rows,
       count(*) FILTER (was = 0) AS new_categories, count(*) FILTER (has = 0) AS lost_categories,
       CASE WHEN sum(was) > 0 AND sum(has) > 0 THEN sum((p - q) * ln(p / q)) END AS psi
FROM kpi_columns LEFT JOIN shares USING (table_name, column_name)
WHERE kind = 'text'
GROUP BY table_name, column_name
