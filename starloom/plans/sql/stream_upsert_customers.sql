-- with: staged_lists
SELECT DISTINCT ON (cliente_id) cliente_id, nombre, ciudad, pais, batch_no AS last_batch
FROM (FROM customer_list WHERE NOT faulty UNION ALL BY NAME FROM dim_cliente)
ORDER BY batch_no DESC NULLS LAST, nombre DESC, ciudad DESC NULLS LAST, pais DESC NULLS LAST
