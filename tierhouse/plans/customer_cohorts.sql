, active AS (
    SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month
    FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), firsts AS (
    SELECT sls_cust_id, min(month) AS cohort_month FROM active GROUP BY 1
)
SELECT f.cohort_month,
       CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM active a JOIN firsts f USING (sls_cust_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1) s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
