-- with: export_cells, export_lines
WITH products AS (
    SELECT DISTINCT ON (productcode) productcode, productline
    FROM (
        SELECT productcode, productline, 1 AS turn, producto_key AS place FROM dim_producto
        UNION ALL
        SELECT productcode, productline, 2, row_id FROM loadable
    )
    ORDER BY turn, place
),
days AS (
    SELECT fecha_key, anio, mes FROM dim_fecha
    UNION ALL
    SELECT DISTINCT fecha_key, year(orderdate)::INT, month(orderdate)::INT
    FROM loadable ANTI JOIN dim_fecha USING (fecha_key)
),
lines AS (
    SELECT anio, mes, productline, sales, false AS added
    FROM fact_ventas JOIN days USING (fecha_key) JOIN dim_producto USING (producto_key)
    UNION ALL
    SELECT year(orderdate)::INT, month(orderdate)::INT, products.productline, sales, true
    FROM loadable
    ANTI JOIN fact_ventas USING (ordernumber, orderlinenumber) JOIN products USING (productcode)
)
SELECT anio, mes, productline, count(*) AS order_lines,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       count(*) FILTER (added) AS added_lines
FROM lines
GROUP BY ALL
