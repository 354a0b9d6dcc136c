SELECT anio, trimestre, region, productline,
       count(*) AS order_lines,
       count(DISTINCT ciudad) AS cities,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(24, 2)) AS total_sales
FROM fact_ventas
JOIN dim_fecha USING (fecha_key)
JOIN dim_pais_region USING (pais_key)
JOIN dim_producto USING (producto_key)
JOIN dim_cliente USING (cliente_id)
GROUP BY anio, trimestre, region, productline
