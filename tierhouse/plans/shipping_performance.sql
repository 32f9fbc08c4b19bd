SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL) AS BIGINT) AS shipped_lines,
       avg(sls_ship_dt - sls_order_dt) FILTER (WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL) AS avg_ship_days,
       CAST(count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines
FROM silver_sales GROUP BY 1
