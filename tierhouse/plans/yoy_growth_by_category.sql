, yearly AS (
    SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
    FROM sales_base WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.order_year, a.sales_amount, b.sales_amount AS previous_sales,
       CASE WHEN b.sales_amount != 0 THEN (a.sales_amount - b.sales_amount) / b.sales_amount END AS growth
FROM yearly a
LEFT JOIN yearly b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
