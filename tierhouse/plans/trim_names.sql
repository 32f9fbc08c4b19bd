-- standalone
SELECT cst_firstname, cst_lastname, trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name
FROM crm_cust_info
