SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_key IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cst_key, ' ') = '') AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_firstname IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cst_firstname, ' ') = '') AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_lastname IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cst_lastname, ' ') = '') AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_marital_status IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cst_marital_status, ' ') = '') AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_gndr IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cst_gndr, ' ') = '') AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cst_create_date IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_id IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_key IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(prd_key, ' ') = '') AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_nm IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(prd_nm, ' ') = '') AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_cost IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_line IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(prd_line, ' ') = '') AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_start_dt IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prd_end_dt IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_ord_num IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(sls_ord_num, ' ') = '') AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_prd_key IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(sls_prd_key, ' ') = '') AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_cust_id IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_order_dt IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_ship_dt IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_due_dt IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_sales IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_quantity IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sls_price IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM crm_sales_details
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cid IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cid, ' ') = '') AS BIGINT) AS empty_values FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cntry IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cntry, ' ') = '') AS BIGINT) AS empty_values FROM erp_loc_a101
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cid IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cid, ' ') = '') AS BIGINT) AS empty_values FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE bdate IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS empty_values FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE gen IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(gen, ' ') = '') AS BIGINT) AS empty_values FROM erp_cust_az12
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(id, ' ') = '') AS BIGINT) AS empty_values FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cat IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(cat, ' ') = '') AS BIGINT) AS empty_values FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE subcat IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(subcat, ' ') = '') AS BIGINT) AS empty_values FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE maintenance IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rtrim(maintenance, ' ') = '') AS BIGINT) AS empty_values FROM erp_px_cat_g1v2
