-- with: export_cells, export_lines
SELECT productcode, productline, msrp, count(*) AS order_lines,
       min(orderdate)::DATE AS first_day, max(orderdate)::DATE AS last_day,
       min(row_id) = min(min(row_id)) OVER (PARTITION BY productcode) AS is_first
FROM loadable
GROUP BY productcode, productline, msrp
QUALIFY count(*) OVER (PARTITION BY productcode) > 1
