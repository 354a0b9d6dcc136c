SELECT venta_key, ordernumber, orderlinenumber, fecha, anio, mes, productcode, productline,
       cliente_id, nombre, ciudad, country_normalized, region,
       quantityordered, priceeach, sales, status, dealsize
FROM fact_ventas
LEFT JOIN dim_fecha USING (fecha_key)
LEFT JOIN dim_producto USING (producto_key)
LEFT JOIN dim_cliente USING (cliente_id)
LEFT JOIN dim_pais_region USING (pais_key)
