SELECT ordernumber, count(*) AS order_lines,
       greatest(max(orderlinenumber), 0)
           - count(DISTINCT orderlinenumber) FILTER (orderlinenumber >= 1) AS missing_lines,
       count(DISTINCT fecha_key) AS days, count(DISTINCT cliente_id) AS customers,
       count(DISTINCT pais_key) AS countries,
       count(*) FILTER (abs(sales - quantityordered * priceeach::DECIMAL(24, 2)) > 0.01)
           AS amount_mismatches
FROM fact_ventas
GROUP BY ordernumber
HAVING missing_lines > 0 OR amount_mismatches > 0 OR days > 1 OR customers > 1 OR countries > 1
