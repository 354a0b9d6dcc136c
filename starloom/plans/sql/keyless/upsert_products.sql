-- with: staged_sales
WITH written AS (
    SELECT DISTINCT ON (productcode) productcode, productline, msrp
    FROM (SELECT DISTINCT batch_no, productcode, productline, msrp FROM staged WHERE NOT faulty)
    WHERE productcode IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_no, productcode) = 1
    ORDER BY batch_no DESC
),
stored AS (SELECT * EXCLUDE (producto_key) FROM dim_producto)
SELECT written.*,
       CASE WHEN stored.productcode IS NULL THEN 'inserted'
            WHEN written IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change
FROM written LEFT JOIN stored ON written.productcode = stored.productcode
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN written USING (productcode)
