SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, category,
       grouping(year(order_date)) = 1 AS year_total,
       grouping(country) = 1 AS country_total,
       grouping(category) = 1 AS category_total,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM sales_base
GROUP BY CUBE (year(order_date), country, category)
HAVING count(*) > 0
