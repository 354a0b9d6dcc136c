-- The staged sales lines in their types, with the flag faulty.
sales_text AS (
    SELECT row_id, batch_no, cliente_id AS written_id,
           nullif(trim(COLUMNS(* EXCLUDE (row_id, batch_no)), ' '), '') AS '\0'
    FROM stg_ventas
),
sales_typed AS (
    SELECT s AS text, s.* REPLACE (
        try_cast(s.ordernumber AS BIGINT) AS ordernumber,
        try_cast(s.orderlinenumber AS BIGINT) AS orderlinenumber,
        try_cast(s.cliente_id AS BIGINT)::VARCHAR AS cliente_id,
        try_cast(s.quantityordered AS INT) AS quantityordered,
        try_cast(s.qtr_id AS INT) AS qtr_id,
        try_cast(s.month_id AS INT) AS month_id,
        try_cast(s.year_id AS INT) AS year_id,
        try_cast(s.priceeach AS DECIMAL(12, 2)) AS priceeach,
        try_cast(s.sales AS DECIMAL(14, 2)) AS sales,
        try_cast(s.msrp AS DECIMAL(12, 2)) AS msrp,
        try_strptime(s.orderdate, ['%m/%d/%Y %H:%M', '%m/%d/%Y']) AS orderdate
    )
    FROM sales_text s
),
staged AS MATERIALIZED (
    SELECT * EXCLUDE (text),
           strftime(orderdate, '%Y%m%d')::BIGINT AS fecha_key,
           list_bool_or(
               list_transform(
                   [text.ordernumber, text.orderlinenumber, text.cliente_id, text.quantityordered,
                    text.qtr_id, text.month_id, text.year_id],
                   lambda x: NOT regexp_full_match(x, '[+-]?\d{1,18}'))
               || list_transform(
                   [text.priceeach, text.sales, text.msrp],
                   lambda x: NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               || [
                   NOT regexp_full_match(
                       text.orderdate, '\d\d?/\d\d?/(19|20|21)\d\d( \d\d?:\d\d)?'),
                   text.orderdate IS NOT NULL AND orderdate IS NULL,
                   list_count([text.quantityordered, text.qtr_id, text.month_id, text.year_id])
                       > list_count([quantityordered, qtr_id, month_id, year_id]),
                   list_count([text.priceeach, text.sales, text.msrp])
                       > list_count([priceeach, sales, msrp]),
                   trim(written_id, ' ') = '',
                   length(status) > 50, length(dealsize) > 30,
                   length(productcode) > 50, length(productline) > 100
               ]
           ) AS faulty
    FROM sales_typed
)
