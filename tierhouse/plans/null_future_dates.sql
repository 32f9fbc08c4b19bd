-- standalone
SELECT bdate, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS birthdate FROM erp_cust_az12
