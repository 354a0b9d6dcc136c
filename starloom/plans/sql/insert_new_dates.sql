-- with: export_cells, export_lines
SELECT *, false AS is_new FROM dim_fecha
UNION ALL
SELECT DISTINCT fecha_key, orderdate::DATE, year(orderdate)::INT, quarter(orderdate)::INT,
       month(orderdate)::INT, monthname(orderdate), day(orderdate)::INT, isodow(orderdate)::INT,
       dayname(orderdate), true
FROM loadable
WHERE fecha_key NOT IN (SELECT fecha_key FROM dim_fecha)
  AND orderdate::DATE NOT IN (SELECT fecha FROM dim_fecha)
