SELECT productline, dealsize, count(*) AS order_lines,
       count(*) FILTER (priceeach < msrp) AS below_list,
       sum(quantityordered * msrp::DECIMAL(24, 2))::DECIMAL(24, 2) AS list_value,
       sum(quantityordered * priceeach::DECIMAL(24, 2))::DECIMAL(24, 2) AS charged_value,
       (list_value - charged_value) / list_value AS discount
FROM fact_ventas JOIN dim_producto USING (producto_key)
WHERE quantityordered > 0 AND priceeach > 0 AND msrp > 0
GROUP BY productline, dealsize
