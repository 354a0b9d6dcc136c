-- with: export_cells, export_lines
SELECT row_id, ordernumber, orderlinenumber, orderdate,
       trunc(coalesce(c['quantityordered'].number, 0))::BIGINT AS quantityordered,
       coalesce(c['priceeach'].number, 0) AS priceeach, coalesce(c['sales'].number, 0) AS sales,
       status, productline, coalesce(c['msrp'].number, 0) AS msrp,
       productcode, customername, city, country, dealsize, customer_id
FROM clean
