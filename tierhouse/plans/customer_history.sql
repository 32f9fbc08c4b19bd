WITH versions AS (
    SELECT DISTINCT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date AS valid_from
    FROM crm_cust_info WHERE cst_id IS NOT NULL
)
SELECT v.*,
       (SELECT CAST(min(n.valid_from) - 1 AS DATE) FROM versions n
        WHERE n.cst_id = v.cst_id AND n.valid_from > v.valid_from) AS valid_to,
       NOT EXISTS (SELECT 1 FROM versions n WHERE n.cst_id = v.cst_id AND v.valid_from IS NOT NULL
                   AND (n.valid_from IS NULL OR n.valid_from > v.valid_from)) AS is_current
FROM versions v
