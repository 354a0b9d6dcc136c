WITH bought AS (
    SELECT cliente_id, fecha, sales,
           date_trunc('month', min(fecha) OVER (PARTITION BY cliente_id))::DATE AS cohort
    FROM fact_ventas JOIN dim_fecha USING (fecha_key)
    WHERE cliente_id != '-1'
),
sizes AS (SELECT cohort, count(DISTINCT cliente_id) AS cohort_size FROM bought GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, fecha)::INT AS months_since,
       count(DISTINCT cliente_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM bought JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
