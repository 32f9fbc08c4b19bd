-- standalone
SELECT cid, CASE WHEN cid LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS customer_number FROM erp_cust_az12
