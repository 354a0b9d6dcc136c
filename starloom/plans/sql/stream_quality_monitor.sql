-- with: export_cells, export_lines
SELECT period_start, count(*) AS rows_in, count(*) FILTER (bad_key) AS bad_keys,
       count(*) FILTER (bad_date) AS bad_dates, count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (bad_key OR bad_date OR bad_amount) / count(*) AS bad_share
FROM (
    SELECT received_at::DATE - unnest(range(7))::INT AS period_start,
           ordernumber IS NULL OR orderlinenumber IS NULL AS bad_key,
           orderdate IS NULL AS bad_date, c['sales'].number IS NULL AS bad_amount
    FROM records
)
GROUP BY period_start
