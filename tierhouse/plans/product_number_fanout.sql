SELECT product_number, CAST(count(*) AS BIGINT) AS dim_rows, CAST(count(DISTINCT category_id) AS BIGINT) AS category_ids
FROM dim_products GROUP BY 1 HAVING count(*) > 1
