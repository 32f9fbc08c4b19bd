SELECT c.cst_id, c.cst_key, l.cntry FROM silver_customers c LEFT JOIN silver_locations l ON c.cst_key = l.cid
