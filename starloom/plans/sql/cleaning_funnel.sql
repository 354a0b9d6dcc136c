-- with: export_cells, export_lines
WITH defaults AS (
    SELECT row_id,
           count(*) FILTER (is_numeric AND number IS NULL) AS zeroed,
           count(*) FILTER (is_text AND value IS NULL) AS unknown,
           count(*) FILTER (is_text AND cleaned = '') AS blank
    FROM (
        SELECT *, column_name IN ('quantityordered', 'priceeach', 'sales', 'msrp') AS is_numeric,
               column_name IN ('status', 'productline', 'productcode', 'customername', 'city',
                               'country', 'dealsize') AS is_text
        FROM cells SEMI JOIN clean USING (row_id)
    )
    GROUP BY row_id
)
SELECT r.source_file, count(*) AS rows_in, count(*) FILTER (row_id > r.first_row_id) AS repeated,
       count(*) FILTER (row_id = r.first_row_id AND r.orderdate IS NULL) AS no_date,
       count(unfit) AS clean_lines, count(*) FILTER (unfit) AS unfit_lines,
       coalesce(sum(zeroed), 0)::BIGINT AS zeroed_cells,
       coalesce(sum(unknown), 0)::BIGINT AS unknown_cells,
       coalesce(sum(blank), 0)::BIGINT AS blank_cells
FROM records r LEFT JOIN clean USING (row_id) LEFT JOIN defaults USING (row_id)
GROUP BY r.source_file
