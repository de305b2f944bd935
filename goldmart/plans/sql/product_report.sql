SELECT product_key, product_name, category, sub_category, cost, last_sale_date,
       CAST(date_diff('month', last_sale_date, {as_of}) AS INTEGER) AS recency,
       CASE WHEN total_sales < 100 THEN 'Low-perfomers' WHEN total_sales BETWEEN 100 AND 300 THEN 'Mid-range'
            ELSE 'High-performers' END AS product_segment,
       CAST(lifespan AS INTEGER) AS lifespan, total_orders, total_customers, total_sales, total_quantity_sold,
       round(avg_selling_price, 1) AS avg_selling_price,
       CAST(total_sales // total_orders AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN lifespan = 0 THEN 0 ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_revenue
FROM (
    SELECT p.product_key, p.product_name, p.category, p.sub_category, p.cost,
           max(f.order_date) AS last_sale_date, date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan,
           count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
           avg(CASE WHEN f.quantity != 0 THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END) AS avg_selling_price
    FROM g_fact f LEFT JOIN g_prod p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY p.product_key, p.product_name, p.category, p.sub_category, p.cost
)
