-- with: export_cells, export_lines
SELECT ordernumber, orderlinenumber, row_id,
       concat_ws(',',
           if(l.fecha_key IS DISTINCT FROM f.fecha_key, 'fecha_key', NULL),
           if(l.quantityordered IS DISTINCT FROM f.quantityordered, 'quantityordered', NULL),
           if(l.priceeach IS DISTINCT FROM f.priceeach, 'priceeach', NULL),
           if(l.sales IS DISTINCT FROM f.sales, 'sales', NULL),
           if(l.status IS DISTINCT FROM f.status, 'status', NULL),
           if(l.dealsize IS DISTINCT FROM f.dealsize, 'dealsize', NULL)) AS changed,
       f.status AS stored_status, l.status AS new_status,
       (l.sales - coalesce(f.sales, 0))::DECIMAL(24, 2) AS sales_change
FROM loadable l JOIN fact_ventas f USING (ordernumber, orderlinenumber)
WHERE changed != ''
