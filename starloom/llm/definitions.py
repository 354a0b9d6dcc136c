"""Reference implementations of two queries in plain DuckDB SQL, not designed to scale."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[start : start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM words WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON target = one
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = component_id AS is_first
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_BYTES_SQL = """
    WITH bytes AS (
        SELECT doc_id, unnest(range(size)) AS place,
               unnest([data[start + 1 : start + 100] FOR start IN range(size)]) AS ahead
        FROM (SELECT doc_id, encode(text) AS data, strlen(text) AS size FROM documents)
    ),
    starts AS (
        SELECT doc_id, place, hex(ahead[1:1]) AS byte,
               octet_length(ahead) = 100
                   AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
        FROM bytes
    ),
    covered AS (
        SELECT *, bool_or(repeats) OVER (so_far ROWS 99 PRECEDING) AS goes,
               bool_or(repeats) OVER (so_far ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS went
        FROM starts WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
           count(*) FILTER (goes AND went IS NOT TRUE) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
