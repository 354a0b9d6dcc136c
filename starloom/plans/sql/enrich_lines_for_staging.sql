-- with: export_cells, export_lines, staged_lists
WITH countries AS (
    SELECT DISTINCT ON (wanted) *, upper(replace(country_normalized, 'ß', 'ss')) AS wanted
    FROM country_list
    WHERE NOT faulty
    ORDER BY batch_no DESC, country_normalized, region, currency
),
customers AS (
    SELECT DISTINCT ON (wanted) cliente_id,
           [upper(replace(part, 'ß', 'ss')) FOR part IN [nombre, ciudad, pais]] AS wanted
    FROM customer_list
    WHERE NOT faulty
    ORDER BY batch_no DESC, cliente_id::BIGINT
)
SELECT row_id, country_normalized, region, currency, country_normalized IS NOT NULL AS region_match,
       cliente_id, cliente_id IS NOT NULL AS cliente_match
FROM loadable
LEFT JOIN countries ON countries.wanted = upper(replace(country, 'ß', 'ss'))
LEFT JOIN customers
    ON customers.wanted = [upper(replace(x, 'ß', 'ss')) FOR x IN [customername, city, country]]
