SELECT c.cst_id, c.cst_gndr, d.gen,
       CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid
