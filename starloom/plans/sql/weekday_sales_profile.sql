SELECT mes, dia_semana_num, count(DISTINCT fecha_key) AS days,
       count(DISTINCT ordernumber) AS orders,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       total_sales / days AS sales_per_day,
       sales_per_day / nullif(sum(total_sales) OVER () / sum(days) OVER (), 0) AS seasonal_index
FROM dim_fecha LEFT JOIN fact_ventas USING (fecha_key)
GROUP BY mes, dia_semana_num
