WITH baskets AS (SELECT DISTINCT ordernumber, producto_key FROM fact_ventas),
triples AS (
    SELECT ordernumber, a.producto_key AS product_1, b.producto_key AS product_2,
           c.producto_key AS product_3
    FROM baskets a JOIN baskets b USING (ordernumber) JOIN baskets c USING (ordernumber)
    WHERE product_1 < product_2 AND product_2 < product_3
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2, product_3) >= 5
),
sets AS (
    SELECT *, NULL AS product_4 FROM triples
    UNION ALL
    SELECT * FROM triples JOIN baskets USING (ordernumber) WHERE producto_key > product_3
)
SELECT product_1, product_2, product_3, product_4, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT ordernumber) FROM baskets) AS support
FROM sets
GROUP BY product_1, product_2, product_3, product_4
HAVING count(*) >= 5 AND count(*) * 10000 >= (SELECT count(DISTINCT ordernumber) FROM baskets)
