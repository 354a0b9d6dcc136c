-- levenshtein counts bytes, so each pair's letters are first replaced by single-byte ones.
WITH known AS (
    SELECT cliente_id, lower(nombre) AS name, lower(ciudad) AS city, lower(pais) AS country
    FROM dim_cliente
    WHERE COLUMNS('nombre|ciudad|pais') NOT IN ('', 'UNKNOWN')
),
pairs AS (
    SELECT a.cliente_id AS cliente_a, b.cliente_id AS cliente_b, a.name AS one, b.name AS other,
           array_to_string(list_distinct(string_split(one || other, '')), '') AS letters,
           array_to_string([chr(code::INT + 1) FOR code IN range(length(letters))], '') AS bytes
    FROM known a JOIN known b USING (city, country)
    WHERE a.cliente_id < b.cliente_id
)
SELECT cliente_a, cliente_b,
       levenshtein(translate(one, letters, bytes), translate(other, letters, bytes))::INT AS edits
FROM pairs
WHERE edits <= 2
