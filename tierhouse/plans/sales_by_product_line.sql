SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(*) AS BIGINT) AS lines
FROM sales_base GROUP BY 1, 2
