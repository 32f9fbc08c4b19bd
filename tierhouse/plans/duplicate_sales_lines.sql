SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, CAST(count(*) AS BIGINT) AS copies
FROM crm_sales_details
GROUP BY ALL
HAVING count(*) > 1
