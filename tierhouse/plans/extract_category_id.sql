-- standalone
SELECT prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info
