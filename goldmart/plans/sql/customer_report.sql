SELECT o.customer_key, c.customer_number,
       coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
       CAST(year({as_of}) - year(c.birth_date) AS INTEGER) AS age,
       CASE WHEN age >= 50 OR age IS NULL THEN '50 and Above' WHEN age < 20 THEN 'Under 20'
            ELSE (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_group,
       CASE WHEN months < 12 OR months IS NULL OR o.total_sales IS NULL THEN 'New' WHEN o.total_sales > 5000 THEN 'VIP' ELSE 'Regular' END AS customer_segment,
       o.last_order_date,
       CAST(date_diff('month', DATE '1900-01-01' + CAST(months AS INTEGER), {as_of}) AS INTEGER) AS recency,
       o.total_orders, o.total_sales,
       CAST(o.total_sales // o.total_orders AS BIGINT) AS avg_order_value,
       CAST(CASE months WHEN 0 THEN 0 ELSE o.total_sales // months END AS BIGINT) AS avg_monthly_spend,
       o.total_quantity, o.total_products, CAST(months AS INTEGER) AS lifespan
FROM (
    SELECT customer_key, max(order_date) AS last_order_date, date_diff('month', min(order_date), max(order_date)) AS months,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT product_key) AS total_products,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM g_fact WHERE order_date IS NOT NULL GROUP BY ALL
) o
LEFT JOIN g_cust c ON c.customer_key = o.customer_key
