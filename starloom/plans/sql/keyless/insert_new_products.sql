-- with: export_cells, export_lines
SELECT productcode, productline, msrp, false AS is_new FROM dim_producto
UNION ALL (
    SELECT DISTINCT ON (productcode) productcode, productline, msrp, true
    FROM loadable ANTI JOIN dim_producto USING (productcode)
    ORDER BY row_id
)
