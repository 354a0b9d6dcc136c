-- with: export_cells, export_lines
SELECT anio, mes, count(*) AS order_lines,
       count(*) FILTER (delay < 0) AS dated_ahead, count(*) FILTER (delay > 7) AS late,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM (
    SELECT year(received_at)::INT AS anio, month(received_at)::INT AS mes,
           (received_at::DATE - orderdate::DATE)::INT AS delay
    FROM clean
)
GROUP BY anio, mes
