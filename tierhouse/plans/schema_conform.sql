-- standalone
SELECT * FROM crm_sales_details
