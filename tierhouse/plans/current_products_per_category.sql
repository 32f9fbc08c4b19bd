SELECT category, CAST(count(*) AS BIGINT) AS products, CAST(sum(cost) AS BIGINT) AS total_cost
FROM dim_products
GROUP BY category
