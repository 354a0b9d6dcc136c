-- with: export_cells, export_lines
WITH rules(column_name, rule, longest) AS (
    VALUES ('ordernumber', 'not_null', NULL), ('orderlinenumber', 'not_null', NULL),
           ('quantityordered', 'range', NULL), ('priceeach', 'range', NULL),
           ('sales', 'range', NULL), ('msrp', 'range', NULL),
           ('status', 'length', 50), ('productline', 'length', 100), ('productcode', 'length', 50),
           ('customername', 'length', 200), ('city', 'length', 120), ('country', 'length', 120),
           ('dealsize', 'length', 30)
),
stored AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, c))::VARCHAR FROM clean)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT column_name, rule, count(row_id) AS violations, min(row_id) AS first_row_id
FROM rules LEFT JOIN stored ON name = column_name AND (value IS NULL OR length(value) > longest)
GROUP BY ALL
