SELECT status, count(*) AS order_lines, count(DISTINCT ordernumber) AS orders,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       order_lines / sum(order_lines) OVER () AS line_share,
       total_sales / nullif(sum(total_sales) OVER (), 0) AS sales_share
FROM fact_ventas
GROUP BY status
