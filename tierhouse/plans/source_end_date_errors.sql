SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(CAST(prd_start_dt AS DATE) - CAST(prd_end_dt AS DATE) AS INTEGER) AS days_before
FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
