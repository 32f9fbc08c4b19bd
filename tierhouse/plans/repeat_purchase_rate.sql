SELECT order_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM (
    SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, sls_cust_id, count(DISTINCT sls_ord_num) AS orders
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY 1, 2
) t GROUP BY 1
