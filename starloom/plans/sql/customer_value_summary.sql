WITH buyers AS (
    SELECT cliente_id, nombre, (max(max(fecha)) OVER () - max(fecha))::INT AS recency_days,
           count(DISTINCT ordernumber) AS orders,
           coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
    FROM fact_ventas JOIN dim_fecha USING (fecha_key) JOIN dim_cliente USING (cliente_id)
    WHERE cliente_id != '-1'
    GROUP BY cliente_id, nombre
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS value_score
FROM buyers
