SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON c.cst_key = d.cid
WHERE c.cst_gndr IN ('Female', 'Male') AND d.gen IN ('Female', 'Male') AND c.cst_gndr != d.gen
