-- with: staged_lists, staged_sales
WITH listed AS (
    SELECT *, (nombre, ciudad, pais) AS details
    FROM (
        FROM customer_list
        WHERE NOT faulty QUALIFY count(*) OVER (PARTITION BY batch_no, cliente_id) = 1
        UNION ALL BY NAME
        FROM dim_cliente
    )
),
versions AS (
    SELECT cliente_id, (row_number() OVER later)::INT AS version, nombre, ciudad, pais,
           batch_no AS from_batch, lead(batch_no) OVER later AS to_batch
    FROM (
        FROM listed QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY cliente_id ORDER BY batch_no NULLS FIRST)
    )
    WINDOW later AS (PARTITION BY cliente_id ORDER BY batch_no NULLS FIRST)
),
lines AS (
    SELECT DISTINCT ON (ordernumber, orderlinenumber)
           coalesce(cliente_id, '-1') AS buyer, batch_no, sales
    FROM staged
    WHERE NOT faulty AND ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
      AND orderdate IS NOT NULL AND productcode IS NOT NULL
    ORDER BY row_id
)
SELECT versions.*, count(buyer) AS order_lines,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM versions LEFT JOIN lines
    ON buyer = cliente_id AND batch_no >= coalesce(from_batch, batch_no)
                          AND batch_no < coalesce(to_batch, batch_no + 1)
GROUP BY ALL
