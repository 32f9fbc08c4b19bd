SELECT * FROM silver_products WHERE prd_end_dt IS NULL
