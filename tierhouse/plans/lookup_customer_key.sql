SELECT s.sls_ord_num, s.sls_cust_id, c.customer_key
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
