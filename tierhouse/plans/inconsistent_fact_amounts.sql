SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_quantity AS quantity, sls_price AS price,
       sls_sales AS sales_amount,
       CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT) AS difference
FROM silver_sales
WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
  AND CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
