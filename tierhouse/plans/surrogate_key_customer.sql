SELECT customer_key, customer_id FROM dim_customers
