SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM silver_sales WHERE sls_ship_dt > sls_due_dt
