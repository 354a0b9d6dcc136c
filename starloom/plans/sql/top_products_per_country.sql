SELECT country_normalized,
       row_number() OVER (PARTITION BY country_normalized
                          ORDER BY total_sales DESC, productcode)::INT AS place,
       productcode, units, total_sales
FROM (
    SELECT country_normalized, productcode, coalesce(sum(quantityordered), 0)::BIGINT AS units,
           coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
    FROM fact_ventas JOIN dim_producto USING (producto_key) JOIN dim_pais_region USING (pais_key)
    GROUP BY ALL
)
QUALIFY place <= 10
