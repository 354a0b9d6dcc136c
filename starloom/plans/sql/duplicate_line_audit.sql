-- with: export_cells, export_lines
SELECT ordernumber, orderlinenumber, count(*) AS copies,
       count(DISTINCT [c[name].value FOR name IN [
           'orderdate', 'quantityordered', 'priceeach', 'sales', 'status', 'productline', 'msrp',
           'productcode', 'customername', 'city', 'country', 'dealsize'
       ]]) AS versions,
       count(DISTINCT source_file) AS deliveries,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       first(orderdate ORDER BY row_id) IS NULL AND count(orderdate) > 0 AS lost
FROM records
WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
GROUP BY ordernumber, orderlinenumber
HAVING copies > 1
