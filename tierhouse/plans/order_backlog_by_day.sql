, kept AS (SELECT * FROM silver_sales WHERE sls_order_dt <= sls_ship_dt),
days AS (
    SELECT CAST(unnest(generate_series(min(sls_order_dt), max(sls_ship_dt), INTERVAL 1 DAY)) AS DATE) AS day FROM kept
)
SELECT day, CAST(count(*) FILTER (WHERE sls_order_dt = day) AS BIGINT) AS ordered_lines,
       CAST(count(*) FILTER (WHERE sls_ship_dt = day) AS BIGINT) AS shipped_lines,
       CAST(count(*) FILTER (WHERE sls_ship_dt > day) AS BIGINT) AS open_lines,
       CAST(count(*) FILTER (WHERE sls_ship_dt > day AND sls_due_dt < day) AS BIGINT) AS overdue_lines
FROM days LEFT JOIN kept ON day BETWEEN sls_order_dt AND sls_ship_dt
GROUP BY day
