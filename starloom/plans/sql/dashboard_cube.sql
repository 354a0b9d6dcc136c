SELECT grouping(anio, status, country_normalized, productline)::INT AS rolled_up,
       anio, status, country_normalized, productline,
       count(*) AS order_lines, count(DISTINCT ordernumber) AS orders,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM fact_ventas
JOIN dim_fecha USING (fecha_key)
JOIN dim_producto USING (producto_key)
JOIN dim_pais_region USING (pais_key)
GROUP BY CUBE (anio, status, country_normalized, productline)
HAVING count(*) > 0
