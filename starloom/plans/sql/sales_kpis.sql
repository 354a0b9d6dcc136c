SELECT coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       count(DISTINCT ordernumber) AS orders, count(*) AS order_lines,
       coalesce(sum(quantityordered), 0)::BIGINT AS units,
       total_sales / nullif(orders, 0) AS average_ticket
FROM fact_ventas
