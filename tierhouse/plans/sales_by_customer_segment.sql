SELECT gender, marital_status, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM sales_base GROUP BY 1, 2
