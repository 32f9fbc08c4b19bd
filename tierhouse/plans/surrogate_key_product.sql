SELECT product_key, start_date, product_number FROM dim_products
