-- with: export_cells
SELECT column_name, count(row_id) - count(value) AS missing,
       count(value) FILTER (trimmed = '') AS blank,
       count(value) FILTER (trimmed != '' AND trimmed != value) AS padded,
       count(DISTINCT value) AS distinct_values,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY holders DESC, value) AS top_value,
       coalesce(max(holders), 0) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS holders FROM cells)
RIGHT JOIN (SELECT column_name FROM (DESCRIBE raw_ventas)) USING (column_name)
WHERE column_name NOT IN ('row_id', 'source_file', 'received_at')
GROUP BY column_name
