-- standalone
SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL
