-- with: export_cells, export_lines
WITH incoming AS (
    SELECT year(received_at)::INT AS anio, month(received_at)::INT AS mes, attribute, value,
           count(*) AS lines, lines / sum(lines) OVER (PARTITION BY anio, mes, attribute) AS share
    FROM loadable UNPIVOT (value FOR attribute IN (status, dealsize, productline, country))
    GROUP BY anio, mes, attribute, value
),
stored AS (
    SELECT attribute, coalesce(text, 'UNKNOWN') AS value,
           count(*) / (SELECT count(*) FROM fact_ventas) AS share
    FROM (
        SELECT status, dealsize, productline, country_normalized AS country
        FROM fact_ventas
        LEFT JOIN dim_producto USING (producto_key) LEFT JOIN dim_pais_region USING (pais_key)
    ) UNPIVOT INCLUDE NULLS (text FOR attribute IN (status, dealsize, productline, country))
    GROUP BY attribute, value
),
expected AS (
    FROM (SELECT DISTINCT anio, mes, attribute FROM incoming) JOIN stored USING (attribute)
)
SELECT anio, mes, attribute, sum(lines)::BIGINT AS order_lines,
       sum(abs(coalesce(incoming.share, 0) - coalesce(expected.share, 0))) / 2 AS distance,
       count(*) FILTER (expected.share IS NULL) AS unseen_values
FROM incoming FULL JOIN expected USING (anio, mes, attribute, value)
GROUP BY ALL
