-- One row per cell of raw_ventas, with every reading that its text has.
export_text AS (
    SELECT row_id, column_name, written,
           CASE WHEN written NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN written END AS value,
           regexp_replace(written, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed
    FROM raw_ventas UNPIVOT INCLUDE NULLS (
        written FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, received_at)))
    )
),
cells AS MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     OR regexp_full_match(trimmed, '[+-]?inf(inity)?', 'i')
                THEN coalesce(try_cast(trimmed AS DOUBLE), 'inf') END AS magnitude,
           CASE WHEN abs(magnitude) < 1e15 THEN magnitude END AS number,
           CASE WHEN regexp_full_match(trimmed, '[+-]?\d{1,18}(\.0+)?')
                THEN try_cast(split_part(trimmed, '.', 1) AS BIGINT) END AS key,
           CASE WHEN regexp_full_match(trimmed, '\d\d?/\d\d?/(19|20|21)\d\d( \d\d?:\d\d)?')
                THEN try_strptime(trimmed, ['%m/%d/%Y %H:%M', '%m/%d/%Y'])
                WHEN regexp_full_match(trimmed, '(19|20|21)\d\d-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
                THEN try_strptime(replace(trimmed, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS moment,
           CASE WHEN value IS NULL THEN 'UNKNOWN' ELSE trimmed END AS cleaned
    FROM export_text
)
