SELECT CAST(date_trunc('month', cst_create_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_customers
FROM silver_customers GROUP BY 1
