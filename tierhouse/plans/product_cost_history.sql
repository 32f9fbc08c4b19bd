SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, coalesce(prd_cost, 0) AS cost,
       lag(coalesce(prd_cost, 0)) OVER w AS previous_cost,
       coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY prd_key
             ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                      prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
