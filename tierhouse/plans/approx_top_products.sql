-- standalone
SELECT sls_prd_key AS product_number, CAST(count(*) AS BIGINT) AS lines
FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
