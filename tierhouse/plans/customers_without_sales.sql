SELECT DISTINCT customer_id, customer_number FROM dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_cust_id = d.customer_id)
