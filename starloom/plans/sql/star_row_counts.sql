UNPIVOT (
    SELECT (SELECT count(*) FROM dim_fecha) AS dim_fecha,
           (SELECT count(*) FROM dim_producto) AS dim_producto,
           (SELECT count(*) FROM dim_cliente) AS dim_cliente,
           (SELECT count(*) FROM dim_pais_region) AS dim_pais_region,
           (SELECT count(*) FROM fact_ventas) AS fact_ventas
) ON COLUMNS(*) INTO NAME tabla VALUE filas
