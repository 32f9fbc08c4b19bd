SELECT c.cst_id AS customer_id, d.dim_rows,
       CAST((SELECT count(*) FROM silver_demographics x WHERE x.cid = c.cst_key) AS BIGINT) AS demographics_rows,
       CAST((SELECT count(*) FROM silver_locations x WHERE x.cid = c.cst_key) AS BIGINT) AS location_rows
FROM silver_customers c
JOIN (SELECT customer_id, CAST(count(*) AS BIGINT) AS dim_rows FROM dim_customers GROUP BY 1 HAVING count(*) > 1) d
  ON d.customer_id = c.cst_id
