SELECT productline, count(*) AS order_lines,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       row_number() OVER (ORDER BY total_sales DESC, productline NULLS LAST)::INT AS place
FROM fact_ventas JOIN dim_producto USING (producto_key)
GROUP BY productline
