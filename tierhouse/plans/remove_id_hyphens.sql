-- standalone
SELECT cid, replace(cid, '-', '') AS customer_number FROM erp_loc_a101
