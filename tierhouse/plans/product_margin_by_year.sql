, costed AS (
    SELECT *, CASE WHEN sls_sales IS NOT NULL AND sls_quantity IS NOT NULL THEN (
        SELECT max(p.prd_cost) FROM silver_products p
        WHERE p.prd_key = s.sls_prd_key AND p.prd_start_dt = (
            SELECT max(q.prd_start_dt) FROM silver_products q
            WHERE q.prd_key = s.sls_prd_key AND q.prd_start_dt <= s.sls_order_dt)) END AS unit_cost
    FROM silver_sales s
)
SELECT sls_prd_key AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(unit_cost) AS BIGINT) AS costed_lines,
       CAST(sum(sls_sales) FILTER (WHERE unit_cost IS NOT NULL) AS BIGINT) AS sales_amount,
       CAST(sum(CAST(sls_quantity AS BIGINT) * unit_cost) AS BIGINT) AS cost_amount,
       CAST(sum(sls_sales - CAST(sls_quantity AS BIGINT) * unit_cost) AS BIGINT) AS margin
FROM costed GROUP BY 1, 2
