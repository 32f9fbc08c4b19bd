WITH numbers AS (
  SELECT cst_key, translate(cst_key, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS letters
  FROM (SELECT DISTINCT cst_key FROM crm_cust_info WHERE cst_key IS NOT NULL)
), crm AS (
  SELECT cst_key, regexp_replace(letters, '^NAS', '') AS form FROM numbers
), given AS (
  SELECT DISTINCT 'erp_cust_az12' AS table_name, cid, regexp_replace(cid, '^NAS', '') AS cleaned FROM erp_cust_az12
  UNION ALL
  SELECT DISTINCT 'erp_loc_a101', cid, replace(cid, '-', '') FROM erp_loc_a101
), unmatched AS (
  SELECT table_name, cid, regexp_replace(
           translate(cid, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '^NAS', '') AS form
  FROM given WHERE cid IS NOT NULL AND cleaned NOT IN (SELECT cst_key FROM crm)
), measured AS (
  SELECT u.table_name, u.cid, c.cst_key, damerau_levenshtein(u.form, c.form) AS errors
  FROM unmatched u JOIN crm c ON damerau_levenshtein(u.form, c.form) <= 1
), closest AS (
  SELECT table_name, cid, errors, count(*) AS candidates, min(cst_key) AS cst_key
  FROM measured GROUP BY table_name, cid, errors
  QUALIFY row_number() OVER (PARTITION BY table_name, cid ORDER BY errors) = 1
)
SELECT u.table_name, u.cid, CAST(c.errors AS INTEGER) AS errors, coalesce(c.candidates, 0) AS candidates,
       CASE WHEN c.candidates = 1 THEN c.cst_key END AS customer_number
FROM unmatched u LEFT JOIN closest c ON c.table_name = u.table_name AND c.cid = u.cid
