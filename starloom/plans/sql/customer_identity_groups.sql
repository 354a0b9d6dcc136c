-- with: export_cells, export_lines
WITH RECURSIVE phones AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM loadable
    WHERE customername NOT IN ('', 'UNKNOWN')
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM phones
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached JOIN phones near ON near.customer_id = other JOIN phones far USING (digits)
    WHERE length(digits) >= 7 AND trim(digits, '0') != ''
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
