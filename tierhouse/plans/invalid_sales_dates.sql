SELECT column_name, reason, CAST(count(*) AS BIGINT) AS rows
FROM (
    SELECT 'sls_order_dt' AS column_name, sls_order_dt AS v FROM crm_sales_details
    UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
) t,
LATERAL (SELECT CASE WHEN v IS NULL THEN 'null' WHEN v = 0 THEN 'zero'
                     WHEN length(CAST(v AS VARCHAR)) != 8 THEN 'length' END AS reason) r
WHERE reason IS NOT NULL
GROUP BY 1, 2
