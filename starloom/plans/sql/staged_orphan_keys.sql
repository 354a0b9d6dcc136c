-- with: staged_sales, staged_lists
WITH named AS (
    SELECT batch_no, kind, orphan_key, count(*) AS order_lines
    FROM staged
    UNPIVOT (orphan_key FOR kind IN (cliente_id AS customer, country_normalized AS country))
    WHERE NOT faulty
    GROUP BY ALL
),
known AS (
    SELECT 'customer' AS kind, cliente_id AS orphan_key, batch_no AS listed, false AS stored
    FROM customer_list WHERE NOT faulty
    UNION ALL
    SELECT 'country', country_normalized, batch_no, false FROM country_list WHERE NOT faulty
    UNION ALL SELECT 'customer', cliente_id, NULL, true FROM dim_cliente
    UNION ALL SELECT 'country', country_normalized, NULL, true FROM dim_pais_region
)
SELECT batch_no, kind, orphan_key, order_lines, min(listed) AS listed_in
FROM named LEFT JOIN known USING (kind, orphan_key)
GROUP BY ALL
HAVING bool_or(stored OR listed <= batch_no) IS NOT TRUE
