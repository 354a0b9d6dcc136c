WITH sold AS (
    SELECT country_normalized, fecha, cliente_id, sales
    FROM fact_ventas JOIN dim_fecha USING (fecha_key) JOIN dim_pais_region USING (pais_key)
),
days AS (
    SELECT country_normalized,
           unnest((SELECT generate_series(min(fecha), max(fecha), INTERVAL 1 DAY) FROM sold))::DATE
               AS fecha
    FROM (SELECT DISTINCT country_normalized FROM sold)
)
SELECT days.country_normalized, days.fecha,
       coalesce(sum(sales) FILTER (sold.fecha = days.fecha), 0)::DECIMAL(24, 2) AS day_sales,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS sales_28d,
       count(DISTINCT nullif(cliente_id, '-1')) AS customers_28d
FROM days
LEFT JOIN sold
    ON sold.country_normalized = days.country_normalized
    AND sold.fecha BETWEEN days.fecha - 27 AND days.fecha
GROUP BY ALL
