-- with: export_cells
SELECT column_name, value, count(*) AS order_lines,
       count(*) / (SELECT count(*) FROM raw_ventas) AS share
FROM cells
WHERE column_name IN ('status', 'productline', 'country', 'territory', 'dealsize')
GROUP BY column_name, value
