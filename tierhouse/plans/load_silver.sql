SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM silver_categories
