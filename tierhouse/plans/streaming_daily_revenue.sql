SELECT sls_order_dt AS order_date, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
