WITH quarters AS (
    SELECT productline, anio, trimestre, coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
    FROM fact_ventas JOIN dim_producto USING (producto_key) JOIN dim_fecha USING (fecha_key)
    GROUP BY ALL
)
SELECT own.*, earlier.total_sales AS prior_sales,
       (own.total_sales - prior_sales) / nullif(prior_sales, 0) AS growth
FROM quarters own
LEFT JOIN quarters earlier
    ON earlier.productline IS NOT DISTINCT FROM own.productline
    AND earlier.trimestre = own.trimestre AND earlier.anio = own.anio - 1
