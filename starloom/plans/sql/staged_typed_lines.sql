-- with: staged_sales
SELECT row_id, batch_no, ordernumber, orderlinenumber, orderdate, fecha_key, productcode,
       coalesce(cliente_id, '-1') AS cliente_id, country_normalized, quantityordered, priceeach,
       sales, status, dealsize, qtr_id, month_id, year_id
FROM staged
WHERE NOT faulty AND COLUMNS('^order(number|linenumber|date)$') IS NOT NULL
