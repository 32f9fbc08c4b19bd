SELECT product_id, product_number, product_name, category FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_prd_key = p.product_number)
