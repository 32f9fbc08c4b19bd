SELECT * FROM (
    SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
           s.sls_order_dt AS order_date,
           NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key) AS missing_product,
           NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) AS missing_customer
    FROM silver_sales s
) t WHERE missing_product OR missing_customer
