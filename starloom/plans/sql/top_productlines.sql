SELECT anio,
       row_number() OVER (PARTITION BY anio ORDER BY total_sales DESC, productline)::INT AS place,
       productline, total_sales,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY anio), 0) AS share
FROM (
    SELECT anio, productline, coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
    FROM fact_ventas JOIN dim_producto USING (producto_key) JOIN dim_fecha USING (fecha_key)
    GROUP BY ALL
)
QUALIFY place <= 5
