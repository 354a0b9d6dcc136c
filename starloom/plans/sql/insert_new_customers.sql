-- with: export_cells, export_lines
SELECT *, false AS is_new FROM dim_cliente
UNION ALL (
    SELECT DISTINCT ON (customer_id) customer_id, customername, city, country, true
    FROM loadable ANTI JOIN dim_cliente ON customer_id = cliente_id
    ORDER BY row_id
)
