WITH levels AS (
    SELECT (3 - bit_count(grouping(region, subregion, country_normalized)))::INT AS level,
           region, subregion, country_normalized,
           count(*) AS order_lines, count(DISTINCT cliente_id) AS customers,
           coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
    FROM fact_ventas JOIN dim_pais_region USING (pais_key)
    GROUP BY ROLLUP (region, subregion, country_normalized)
    HAVING count(*) > 0
)
SELECT own.*, own.total_sales / nullif(parent.total_sales, 0) AS parent_share
FROM levels own
LEFT JOIN levels parent
    ON parent.level = own.level - 1
    AND (parent.level < 1 OR parent.region IS NOT DISTINCT FROM own.region)
    AND (parent.level < 2 OR parent.subregion IS NOT DISTINCT FROM own.subregion)
