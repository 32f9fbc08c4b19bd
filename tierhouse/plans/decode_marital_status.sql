-- standalone
SELECT cst_marital_status,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS marital_status
FROM crm_cust_info
