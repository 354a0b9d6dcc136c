-- with: export_cells
SELECT coalesce(nullif(country, ''), 'UNKNOWN') AS country, count(*) AS order_lines,
       coalesce(sum(number), 0) AS total_sales, max(received_at) AS last_received
FROM raw_ventas JOIN cells USING (row_id)
WHERE column_name = 'sales'
GROUP BY 1
