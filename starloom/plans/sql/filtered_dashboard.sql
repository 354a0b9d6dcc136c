WITH chosen AS (
    SELECT ordernumber, sales, strftime(fecha, '%Y-%m') AS month, country_normalized, productline
    FROM fact_ventas
    JOIN dim_fecha USING (fecha_key)
    JOIN dim_producto USING (producto_key)
    JOIN dim_pais_region USING (pais_key)
    WHERE status = 'Delivered' AND fecha BETWEEN '2023-07-01' AND '2024-06-30'
)
SELECT CASE grouping(month, country_normalized, productline)
           WHEN 3 THEN 'month' WHEN 5 THEN 'country' WHEN 6 THEN 'productline' ELSE 'total'
       END AS panel,
       if(panel = 'total', 'all', coalesce(month, country_normalized, productline)) AS label,
       count(*) AS order_lines, count(DISTINCT ordernumber) AS orders,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       total_sales / nullif(orders, 0) AS average_ticket
FROM chosen
GROUP BY GROUPING SETS (month, country_normalized, productline, ())
