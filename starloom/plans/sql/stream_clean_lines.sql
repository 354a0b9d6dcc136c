-- with: export_cells, export_lines
SELECT ordernumber, orderlinenumber, row_id, orderdate, productcode, customer_id,
       quantityordered, sales, status
FROM loadable
