, measures AS (
    SELECT sls_cust_id AS customer_id,
           CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS frequency,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary
    FROM silver_sales WHERE sls_cust_id IS NOT NULL
    GROUP BY 1 HAVING max(sls_order_dt) IS NOT NULL
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM measures
