SELECT d.customer_key, d.customer_id,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders,
       CAST(count(f.customer_key) AS BIGINT) AS lines,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales_amount,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customers d
LEFT JOIN fact_sales f ON f.customer_key = d.customer_key
GROUP BY 1, 2
