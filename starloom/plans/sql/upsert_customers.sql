-- with: staged_lists
WITH written AS (
    SELECT DISTINCT ON (cliente_id) * EXCLUDE (faulty)
    FROM (
        FROM customer_list
        WHERE NOT faulty QUALIFY count(*) OVER (PARTITION BY batch_no, cliente_id) = 1
        UNION ALL BY NAME
        FROM dim_cliente
    )
    ORDER BY batch_no DESC NULLS LAST
)
SELECT cliente_id, w.nombre, w.ciudad, w.pais,
       CASE WHEN s.cliente_id IS NULL THEN 'inserted'
            WHEN (w.nombre, w.ciudad, w.pais) IS DISTINCT FROM (s.nombre, s.ciudad, s.pais)
            THEN 'updated' ELSE 'unchanged' END AS change,
       batch_no AS last_batch
FROM written w LEFT JOIN dim_cliente s USING (cliente_id)
