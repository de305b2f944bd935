SELECT CASE WHEN grouping(m) = 0 THEN 'month' WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS period,
       CASE WHEN grouping(m) = 0 THEN m WHEN grouping(y) = 0 THEN y END AS period_start,
       grouping(country) = 0 AS by_country, country, grouping(category) = 0 AS by_category, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM (
    SELECT f.*, CAST(date_trunc('year', order_date) AS DATE) AS y, CAST(date_trunc('month', order_date) AS DATE) AS m,
           min(c.country) OVER (PARTITION BY lower(rtrim(c.country, ' '))) AS country,
           min(p.category) OVER (PARTITION BY lower(rtrim(p.category, ' '))) AS category
    FROM g_fact f LEFT JOIN g_cust c USING (customer_key) LEFT JOIN g_prod p USING (product_key)
    WHERE order_date IS NOT NULL
)
GROUP BY GROUPING SETS (
    (), (country), (category), (country, category),
    (y), (y, country), (y, category), (y, country, category),
    (m), (m, country), (m, category), (m, country, category)
)
