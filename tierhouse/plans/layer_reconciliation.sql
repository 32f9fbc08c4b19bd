SELECT table_name, bronze_rows, silver_rows, null_key_rows,
       bronze_rows - silver_rows - null_key_rows AS superseded_rows
FROM (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS bronze_rows,
           (SELECT count(*) FROM silver_customers) AS silver_rows,
           (SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL) AS null_key_rows
    UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products), 0
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales), 0
    UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations), 0
    UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics), 0
    UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories), 0
) t
