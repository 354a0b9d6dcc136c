-- with: export_cells
SELECT count(*) AS "rows", 18 AS "columns", coalesce(sum(missing), 0)::BIGINT AS null_cells,
       count(*) - count(DISTINCT content) AS duplicate_rows, coalesce(sum(sales), 0) AS sales_sum
FROM (
    SELECT list(value ORDER BY column_name) AS content, count(*) - count(value) AS missing,
           max(number) FILTER (column_name = 'sales') AS sales
    FROM cells
    GROUP BY row_id
)
