SELECT cat_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE prd_end_dt IS NULL) AS BIGINT) AS current_versions
FROM silver_products
WHERE cat_id IS NOT NULL AND cat_id NOT IN (SELECT id FROM silver_categories WHERE id IS NOT NULL)
GROUP BY 1
