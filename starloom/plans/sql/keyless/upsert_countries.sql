-- with: staged_lists
WITH written AS (
    SELECT DISTINCT ON (country_normalized) * EXCLUDE (batch_no, faulty)
    FROM country_list
    WHERE NOT faulty
    QUALIFY count(*) OVER (PARTITION BY batch_no, country_normalized) = 1
    ORDER BY batch_no DESC
),
stored AS (SELECT * EXCLUDE (pais_key) FROM dim_pais_region)
SELECT written.*,
       CASE WHEN stored.country_normalized IS NULL THEN 'inserted'
            WHEN written IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change
FROM written LEFT JOIN stored ON written.country_normalized = stored.country_normalized
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN written USING (country_normalized)
