WITH lines AS (
  SELECT sls_ord_num,
         CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS shipped,
         CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS due
  FROM (SELECT DISTINCT * FROM crm_sales_details) WHERE sls_ord_num IS NOT NULL
), judged AS (
  SELECT *, coalesce(due < DATE '2025-01-01' AND (shipped IS NULL OR shipped > due), false) AS overdue FROM lines
)
SELECT sls_ord_num AS order_number, min(due) FILTER (overdue) AS first_due_date,
       count(*) FILTER (overdue) AS overdue_lines, count(*) AS order_lines,
       CASE WHEN count(*) FILTER (overdue AND shipped IS NULL) = 0
            THEN max(shipped) FILTER (overdue) END AS settled_date
FROM judged GROUP BY sls_ord_num HAVING count(*) FILTER (overdue) > 0
