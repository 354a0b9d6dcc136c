-- with: export_cells, export_lines
SELECT ordernumber, orderlinenumber, false AS is_new, fecha_key, productcode, cliente_id,
       country_normalized, quantityordered, priceeach, sales, status, dealsize
FROM fact_ventas
LEFT JOIN dim_producto USING (producto_key) LEFT JOIN dim_pais_region USING (pais_key)
UNION ALL
SELECT ordernumber, orderlinenumber, true, fecha_key, productcode, customer_id,
       country, quantityordered, priceeach, sales, status, dealsize
FROM loadable ANTI JOIN fact_ventas USING (ordernumber, orderlinenumber)
