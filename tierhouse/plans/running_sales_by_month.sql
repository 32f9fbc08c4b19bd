SELECT category, month, sales_amount,
       CAST(sum(sales_amount) OVER (PARTITION BY category ORDER BY month) AS BIGINT) AS cumulative_sales
FROM (
    SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
    FROM sales_base WHERE order_date IS NOT NULL GROUP BY 1, 2
) t
