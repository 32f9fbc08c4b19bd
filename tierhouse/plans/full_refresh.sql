SELECT cid, cntry FROM silver_locations
