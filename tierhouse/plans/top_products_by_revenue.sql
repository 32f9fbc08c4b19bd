SELECT category, product_id, product_number, product_name, revenue, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rnk
    FROM (
        SELECT p.category, p.product_id, p.product_number, p.product_name,
               CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
        FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
        GROUP BY p.product_key, 1, 2, 3, 4
    ) r
) t
WHERE rnk <= 10
