SELECT country_normalized, min(region) AS region, count(DISTINCT ordernumber) AS orders,
       count(DISTINCT cliente_id) AS customers,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       total_sales / orders AS average_ticket,
       total_sales / nullif(sum(total_sales) OVER (), 0) AS share
FROM fact_ventas JOIN dim_pais_region USING (pais_key)
GROUP BY country_normalized
