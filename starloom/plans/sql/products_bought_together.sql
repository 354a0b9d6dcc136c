WITH baskets AS (
    SELECT ordernumber, producto_key, count(*) OVER (PARTITION BY producto_key) AS orders
    FROM fact_ventas
    GROUP BY ordernumber, producto_key
)
SELECT a.producto_key AS product_a, b.producto_key AS product_b, count(*) AS together,
       a.orders AS orders_a, b.orders AS orders_b, together / orders_a AS confidence,
       together * (SELECT count(DISTINCT ordernumber) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.ordernumber = b.ordernumber AND a.producto_key < b.producto_key
GROUP BY a.producto_key, b.producto_key, a.orders, b.orders
HAVING together >= 5
