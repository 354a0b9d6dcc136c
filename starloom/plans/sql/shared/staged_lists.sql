-- The customer and country lists in staged values, without the rows that lack a key.
customer_list AS (
    SELECT batch_no, nombre, ciudad, pais,
           CASE WHEN regexp_full_match(id, '[+-]?\d{1,18}')
                THEN try_cast(id AS BIGINT)::VARCHAR END AS cliente_id,
           (cliente_id IS NULL OR nombre IS NULL OR length(nombre) > 200
               OR length(ciudad) > 120 OR length(pais) > 120) IS TRUE AS faulty
    FROM (
        SELECT batch_no, nullif(trim(cliente_id, ' '), '') AS id,
               nullif(trim(COLUMNS('nombre|ciudad|pais'), ' '), '') AS '\0'
        FROM stg_clientes
    )
    WHERE id IS NOT NULL
),
country_list AS (
    SELECT *,
           (length(country_normalized) > 120 OR length(capital) > 120 OR length(region) > 80
               OR length(subregion) > 120 OR length(currency) > 120
               OR length(country_code2) > 2 OR length(country_code3) > 3) IS TRUE AS faulty
    FROM (
        SELECT batch_no, nullif(trim(COLUMNS(* EXCLUDE batch_no), ' '), '') AS '\0'
        FROM stg_regiones
    )
    WHERE country_normalized IS NOT NULL
)
