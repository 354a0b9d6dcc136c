WITH members AS (
    SELECT 'dim_fecha' AS tabla, fecha_key::VARCHAR AS key, fecha::VARCHAR AS name,
           trimestre NOT BETWEEN 1 AND 4 OR mes NOT BETWEEN 1 AND 12 OR dia NOT BETWEEN 1 AND 31
               OR dia_semana_num NOT BETWEEN 1 AND 7
               OR length(nombre_mes) > 20 OR length(nombre_dia_semana) > 20 AS bad
    FROM dim_fecha
    UNION ALL
    SELECT 'dim_producto', producto_key, productcode,
           length(productcode) > 50 OR length(productline) > 100
    FROM dim_producto
    UNION ALL
    SELECT 'dim_cliente', cliente_id, cliente_id,
           nombre IS NULL OR length(nombre) > 200 OR length(ciudad) > 120 OR length(pais) > 120
    FROM dim_cliente
    UNION ALL
    SELECT 'dim_pais_region', pais_key, country_normalized,
           length(country_normalized) > 120 OR length(capital) > 120 OR length(region) > 80
               OR length(subregion) > 120 OR length(currency) > 120
               OR length(country_code2) > 2 OR length(country_code3) > 3
    FROM dim_pais_region
),
pointers AS (
    UNPIVOT (
        SELECT fecha_key::VARCHAR AS dim_fecha, producto_key::VARCHAR AS dim_producto,
               cliente_id AS dim_cliente, pais_key::VARCHAR AS dim_pais_region
        FROM fact_ventas
    ) ON COLUMNS(*) INTO NAME tabla VALUE key
),
used AS (SELECT tabla, key, count(*) AS facts FROM pointers GROUP BY ALL)
SELECT tabla, count(name) AS filas, count(name) - count(DISTINCT name) AS repeated_keys,
       count(*) FILTER (bad) AS bad_rows,
       coalesce(sum(facts) FILTER (name IS NULL), 0)::BIGINT AS orphan_facts,
       count(name) FILTER (facts IS NULL) AS unused_rows,
       sum(coalesce(facts, 0)) FILTER (
           (tabla, name) IN (('dim_cliente', '-1'), ('dim_pais_region', 'UNKNOWN'))
       )::BIGINT AS default_facts
FROM unnest(['dim_fecha', 'dim_producto', 'dim_cliente', 'dim_pais_region']) AS dimensions(tabla)
LEFT JOIN (FROM members FULL JOIN used USING (tabla, key)) USING (tabla)
GROUP BY tabla
UNION ALL
SELECT 'fact_ventas', count(*), count(*) - count(DISTINCT (ordernumber, orderlinenumber)),
       count(*) FILTER (length(status) > 50 OR length(dealsize) > 30), NULL, NULL, NULL
FROM fact_ventas
