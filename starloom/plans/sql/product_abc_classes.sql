WITH totals AS (
    SELECT productcode, coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
           row_number() OVER best_first AS position,
           sum(total_sales) OVER best_first AS so_far,
           sum(greatest(total_sales, 0)) OVER () AS overall
    FROM dim_producto LEFT JOIN fact_ventas USING (producto_key)
    GROUP BY producto_key, productcode
    WINDOW best_first AS (ORDER BY coalesce(sum(sales), 0) DESC, productcode, producto_key)
)
SELECT productcode, total_sales,
       CASE WHEN total_sales > 0 THEN position END AS place,
       CASE WHEN total_sales > 0 THEN so_far / overall END AS cumulative_share,
       CASE WHEN total_sales <= 0 THEN 'N'
            WHEN (so_far - total_sales) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - total_sales) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM totals
