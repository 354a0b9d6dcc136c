SELECT dealsize, count(*) AS order_lines, count(*) / sum(count(*)) OVER () AS line_share,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       min(sales) AS min_sales, avg(sales) AS mean_sales, max(sales) AS max_sales
FROM fact_ventas
GROUP BY dealsize
