-- standalone
SELECT prd_key, substring(prd_key, 7) AS product_number FROM crm_prd_info
