SELECT *, row_number() OVER so_far AS order_seq,
       (order_day - lag(order_day) OVER so_far)::INT AS days_since_previous,
       sum(order_sales) OVER so_far::DECIMAL(24, 2) AS running_sales
FROM (
    SELECT cliente_id, ordernumber, min(fecha) AS order_day,
           coalesce(sum(sales), 0)::DECIMAL(24, 2) AS order_sales
    FROM fact_ventas JOIN dim_fecha USING (fecha_key)
    WHERE cliente_id != '-1'
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY cliente_id ORDER BY order_day, ordernumber)
