-- with: staged_sales, staged_lists
WITH customers AS (
    SELECT cliente_id FROM dim_cliente
    UNION SELECT cliente_id FROM customer_list WHERE NOT faulty
    UNION SELECT '-1'
),
countries AS (
    SELECT country_normalized AS name FROM dim_pais_region
    UNION SELECT country_normalized FROM country_list WHERE NOT faulty
)
SELECT DISTINCT ON (ordernumber, orderlinenumber)
       ordernumber, orderlinenumber, batch_no, fecha_key, productcode, customers.cliente_id,
       coalesce(name, 'UNKNOWN') AS country_normalized,
       quantityordered, priceeach, sales, status, dealsize, qtr_id, month_id, year_id
FROM staged
ANTI JOIN fact_ventas USING (ordernumber, orderlinenumber)
JOIN customers ON customers.cliente_id = coalesce(staged.cliente_id, '-1')
LEFT JOIN countries ON name = staged.country_normalized
WHERE NOT faulty AND COLUMNS('^(order(number|linenumber|date)|productcode)$') IS NOT NULL
ORDER BY batch_no, row_id
