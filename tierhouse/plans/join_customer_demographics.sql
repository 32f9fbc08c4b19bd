SELECT c.cst_id, c.cst_key, d.bdate, d.gen FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid
