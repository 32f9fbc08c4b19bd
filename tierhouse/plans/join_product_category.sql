SELECT p.prd_id, p.cat_id, k.cat, k.subcat, k.maintenance
FROM silver_products p LEFT JOIN silver_categories k ON p.cat_id = k.id
