SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
