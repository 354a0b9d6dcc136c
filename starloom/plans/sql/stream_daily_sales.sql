-- with: export_cells, export_lines
SELECT orderdate::DATE AS fecha, productline,
       count(*) FILTER (NOT late) AS order_lines,
       coalesce(sum(sales) FILTER (NOT late), 0)::DECIMAL(24, 2) AS total_sales,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales) FILTER (late), 0)::DECIMAL(24, 2) AS late_sales
FROM (SELECT *, received_at::DATE - orderdate::DATE > 7 AS late FROM loadable)
GROUP BY ALL
