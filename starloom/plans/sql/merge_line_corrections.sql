-- with: export_cells, export_lines
WITH latest AS (
    SELECT DISTINCT ON (ordernumber, orderlinenumber) *
    FROM dated WHERE NOT unfit ORDER BY row_id DESC
)
SELECT ordernumber, orderlinenumber, venta_key AS stored_key, row_id,
       coalesce(f.fecha_key, l.fecha_key) AS fecha_key,
       coalesce(f.cliente_id, l.customer_id) AS cliente_id,
       if(row_id IS NULL, f.quantityordered, l.quantityordered) AS quantityordered,
       if(row_id IS NULL, f.priceeach, l.priceeach) AS priceeach,
       if(row_id IS NULL, f.sales, l.sales) AS sales,
       if(row_id IS NULL, f.status, l.status) AS status,
       if(row_id IS NULL, f.dealsize, l.dealsize) AS dealsize,
       CASE WHEN venta_key IS NULL THEN 'inserted'
            WHEN row_id IS NOT NULL
                 AND (f.quantityordered, f.priceeach, f.sales, f.status, f.dealsize)
                     IS DISTINCT FROM (l.quantityordered, l.priceeach, l.sales, l.status, l.dealsize)
            THEN 'updated' ELSE 'unchanged' END AS change,
       coalesce(l.sales - coalesce(f.sales, 0), 0)::DECIMAL(24, 2) AS sales_change
FROM fact_ventas f FULL JOIN latest l USING (ordernumber, orderlinenumber)
