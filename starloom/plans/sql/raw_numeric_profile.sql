-- with: export_cells
SELECT column_name, count(row_id) - count(value) AS missing, count(number) AS numbers,
       count(value) - count(number) AS unreadable, count(*) FILTER (number < 0) AS negatives,
       min(number) AS minimum, max(number) AS maximum, avg(number) AS mean,
       stddev_samp(number) AS stddev, quantile_cont(number, 0.25) AS q1,
       quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3
FROM cells
RIGHT JOIN (SELECT unnest(['quantityordered', 'priceeach', 'sales', 'msrp']) AS column_name)
    USING (column_name)
GROUP BY column_name
