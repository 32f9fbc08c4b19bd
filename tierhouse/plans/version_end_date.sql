-- standalone
SELECT prd_id, prd_key, prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                    prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST) AS DATE) - 1 AS DATE) AS version_end
FROM crm_prd_info
