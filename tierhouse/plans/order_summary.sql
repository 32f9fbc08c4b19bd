SELECT sls_ord_num AS order_number, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
       CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS customers,
       min(sls_order_dt) AS first_order_date, max(sls_ship_dt) AS last_ship_date
FROM silver_sales GROUP BY 1
