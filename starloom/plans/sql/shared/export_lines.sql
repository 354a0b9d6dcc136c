-- Every record with its readings, then the clean lines and the loadable ones. Needs export_cells.
cells_by_row AS (
    SELECT row_id, map(list(column_name), list(cells)) AS c FROM cells GROUP BY row_id
),
records AS MATERIALIZED (
    SELECT row_id, source_file, received_at, phone, c,
           c['ordernumber'].key AS ordernumber,
           c['orderlinenumber'].key AS orderlinenumber,
           c['orderdate'].moment AS orderdate,
           min(row_id) OVER (PARTITION BY c['ordernumber'].key, c['orderlinenumber'].key)
               AS first_row_id
    FROM cells_by_row JOIN raw_ventas USING (row_id)
),
dated AS MATERIALIZED (
    SELECT *,
           strftime(orderdate, '%Y%m%d')::BIGINT AS fecha_key,
           try_cast(trunc(coalesce(c['quantityordered'].magnitude, 0)) AS INT) AS quantityordered,
           try_cast(if(c['priceeach'].magnitude IS NULL, '0', c['priceeach'].trimmed)
                    AS DECIMAL(12, 2)) AS priceeach,
           try_cast(if(c['sales'].magnitude IS NULL, '0', c['sales'].trimmed)
                    AS DECIMAL(14, 2)) AS sales,
           try_cast(if(c['msrp'].magnitude IS NULL, '0', c['msrp'].trimmed)
                    AS DECIMAL(12, 2)) AS msrp,
           c['status'].cleaned AS status,
           c['productline'].cleaned AS productline,
           c['productcode'].cleaned AS productcode,
           c['customername'].cleaned AS customername,
           c['city'].cleaned AS city,
           c['country'].cleaned AS country,
           c['dealsize'].cleaned AS dealsize,
           upper(replace(concat_ws('|', customername, city, country), 'ß', 'ss')) AS customer_id,
           ordernumber IS NULL OR orderlinenumber IS NULL OR quantityordered IS NULL
               OR priceeach IS NULL OR sales IS NULL OR msrp IS NULL
               OR length(status) > 50 OR length(productline) > 100 OR length(productcode) > 50
               OR length(customername) > 200 OR length(city) > 120 OR length(country) > 120
               OR length(dealsize) > 30 AS unfit
    FROM records
    WHERE orderdate IS NOT NULL
),
clean AS (FROM dated WHERE row_id = first_row_id),
loadable AS (SELECT * EXCLUDE (c) FROM clean WHERE NOT unfit)
