WITH dated AS (
    SELECT make_date(anio, mes, 1) AS month, ordernumber, sales
    FROM fact_ventas JOIN dim_fecha USING (fecha_key)
),
months AS (
    SELECT month, count(DISTINCT ordernumber) AS orders,
           coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
           lag(total_sales) OVER (ORDER BY month) AS previous
    FROM (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM dated
    ) LEFT JOIN dated USING (month)
    GROUP BY month
)
SELECT year(month)::INT AS anio, month(month)::INT AS mes, orders, total_sales,
       (total_sales - previous) / nullif(previous, 0) AS growth,
       sum(total_sales) OVER (PARTITION BY anio ORDER BY mes)::DECIMAL(24, 2) AS year_to_date
FROM months
