-- standalone
SELECT prd_cost, coalesce(prd_cost, 0) AS cost FROM crm_prd_info
