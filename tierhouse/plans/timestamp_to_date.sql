-- standalone
SELECT prd_start_dt, CAST(prd_start_dt AS DATE) AS start_date FROM crm_prd_info
