SELECT table_name, column_name, '2025-11-20' AS snapshot_id, count(is_cell) AS row_count,
       count(is_cell) - count(value) AS null_count,
       CASE WHEN kind <> 'double' THEN count(DISTINCT value) END AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean,
       stddev_samp(number) AS stddev, quantile_disc(number, 0.25) AS p25,
       quantile_disc(number, 0.5) AS p50, quantile_disc(number, 0.75) AS p75
FROM kpi_columns LEFT JOIN kpi_cells USING (table_name, column_name)
GROUP BY table_name, column_name, kind
