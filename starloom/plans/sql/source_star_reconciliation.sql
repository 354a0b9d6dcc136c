-- with: export_cells, export_lines
SELECT coalesce(year(orderdate), d.anio)::INT AS anio,
       coalesce(month(orderdate), d.mes)::INT AS mes,
       count(*) - count(venta_key) AS source_only, count(*) - count(row_id) AS star_only,
       count(row_id) FILTER (venta_key IS NOT NULL) AS in_both,
       count(venta_key) FILTER (l.sales != coalesce(f.sales, 0)) AS amount_differs,
       coalesce(sum(l.sales), 0)::DECIMAL(24, 2) AS source_sales,
       coalesce(sum(f.sales), 0)::DECIMAL(24, 2) AS star_sales
FROM loadable l
FULL JOIN fact_ventas f USING (ordernumber, orderlinenumber)
LEFT JOIN dim_fecha d ON d.fecha_key = f.fecha_key
WHERE row_id IS NOT NULL OR d.fecha_key IS NOT NULL
GROUP BY 1, 2
