-- with: export_cells, export_lines
SELECT * EXCLUDE (pais_key), false AS is_new FROM dim_pais_region
UNION ALL
SELECT DISTINCT country, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UN', 'UNK', true
FROM loadable ANTI JOIN dim_pais_region ON country = country_normalized
