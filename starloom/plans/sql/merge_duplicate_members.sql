WITH customers AS (
    SELECT cliente_id,
           first_value(cliente_id) OVER (
               PARTITION BY texts ORDER BY NOT regexp_full_match(cliente_id, '[0-9]+'), cliente_id
           ) AS survivor
    FROM (
        SELECT cliente_id, [upper(replace(t, 'ß', 'ss')) FOR t IN [nombre, ciudad, pais]] AS texts
        FROM dim_cliente
    )
    WHERE cliente_id != '-1' AND list_count(texts) = 3 AND NOT list_has_any(texts, ['', 'UNKNOWN'])
),
countries AS (
    SELECT pais_key,
           min(pais_key) OVER (PARTITION BY upper(replace(country_normalized, 'ß', 'ss'))) AS survivor
    FROM dim_pais_region WHERE country_normalized != 'UNKNOWN'
),
moved AS (
    SELECT venta_key, sales,
           coalesce(c.survivor, f.cliente_id) AS cliente_id,
           coalesce(p.survivor, f.pais_key) AS pais_key,
           (c.survivor != f.cliente_id) IS TRUE AS customer_moved,
           (p.survivor != f.pais_key) IS TRUE AS country_moved
    FROM fact_ventas f LEFT JOIN customers c USING (cliente_id) LEFT JOIN countries p USING (pais_key)
)
SELECT venta_key, sales, cliente_id, nombre, pais_key, country_normalized,
       customer_moved, country_moved
FROM moved LEFT JOIN dim_cliente USING (cliente_id) LEFT JOIN dim_pais_region USING (pais_key)
