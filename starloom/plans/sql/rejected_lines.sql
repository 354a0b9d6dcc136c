-- with: export_cells, export_lines
SELECT row_id, r.source_file,
       CASE WHEN row_id > r.first_row_id THEN 'repeated_pair'
            WHEN r.orderdate IS NULL THEN 'no_date'
            WHEN unfit THEN 'unfit'
            WHEN (r.ordernumber, r.orderlinenumber)
                 IN (SELECT (ordernumber, orderlinenumber) FROM fact_ventas) THEN 'already_stored'
       END AS reason,
       nullif(r.first_row_id, row_id) AS first_row_id
FROM records r LEFT JOIN clean USING (row_id)
WHERE row_id NOT IN (
    SELECT row_id FROM loadable ANTI JOIN fact_ventas USING (ordernumber, orderlinenumber)
)
