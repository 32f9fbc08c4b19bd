-- standalone
SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
