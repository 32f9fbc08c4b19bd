-- standalone
SELECT cst_gndr, CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender
FROM crm_cust_info
