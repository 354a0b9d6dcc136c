-- with: export_cells, export_lines
WITH sizes AS (
    UNPIVOT (
        SELECT count(DISTINCT fecha_key) AS dim_fecha, count(DISTINCT productcode) AS dim_producto,
               count(DISTINCT customer_id) AS dim_cliente,
               count(DISTINCT country) AS dim_pais_region, count(*) AS fact_ventas
        FROM loadable
    ) ON COLUMNS(*) INTO NAME tabla VALUE size
)
SELECT attempt, tabla, if(attempt = 1, 0, size) AS filas, filas AS distinct_keys,
       if(attempt = 2, size, 0) AS added
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM sizes)
