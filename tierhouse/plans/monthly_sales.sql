SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM sales_base GROUP BY 1
