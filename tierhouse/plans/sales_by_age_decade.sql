SELECT age_decade, CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (
    SELECT *, CASE WHEN age >= 0 THEN CAST(10 * floor(age / 10) AS INTEGER) END AS age_decade
    FROM (
        SELECT *, year(order_date) - year(birthdate)
                  - CASE WHEN month(order_date) < month(birthdate)
                           OR (month(order_date) = month(birthdate) AND day(order_date) < day(birthdate))
                         THEN 1 ELSE 0 END AS age
        FROM sales_base
    ) a
) b
GROUP BY 1
