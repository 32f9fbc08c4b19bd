SELECT country, sales_amount, orders,
       CASE WHEN orders > 0 THEN sales_amount / orders END AS avg_order_value,
       sales_amount / sum(sales_amount) OVER () AS share
FROM (
    SELECT country, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
           CAST(count(DISTINCT order_number) AS BIGINT) AS orders
    FROM sales_base GROUP BY 1
) t
