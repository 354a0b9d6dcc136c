-- with: staged_sales
SELECT batch_no, count(*) AS order_lines,
       count(*) FILTER (lower(region_match) = 'true') / count(*) AS region_match_rate,
       count(*) FILTER (lower(cliente_match) = 'true') / count(*) AS cliente_match_rate,
       coalesce(sum(sales) FILTER (
           (lower(region_match) = 'true' AND lower(cliente_match) = 'true') IS NOT TRUE
       ), 0)::DECIMAL(24, 2) AS unmatched_sales,
       count(orderdate) FILTER (
           (qtr_id, month_id, year_id)
           IS DISTINCT FROM (quarter(orderdate), month(orderdate), year(orderdate))
       ) AS period_mismatches
FROM staged
WHERE NOT faulty
GROUP BY batch_no
