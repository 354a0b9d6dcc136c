SELECT venta_key, ordernumber, orderlinenumber, producto_key, priceeach,
       usual::DOUBLE AS median_price, priceeach / usual AS ratio
FROM (
    SELECT *, median(priceeach::DECIMAL(18, 4)) OVER (PARTITION BY producto_key) AS usual
    FROM fact_ventas
    WHERE priceeach > 0
)
WHERE priceeach > 3 * usual OR 3 * priceeach < usual
