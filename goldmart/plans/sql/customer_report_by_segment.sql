SELECT age_group, customer_segment, total_customers, total_orders, total_sales, total_quantity,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
       CAST(total_sales // total_customers AS BIGINT) AS avg_sales_per_customer,
       CASE WHEN sum(total_sales) OVER () = 0 THEN NULL
            ELSE round(CAST(total_sales AS DOUBLE) * 100.0 / sum(total_sales) OVER (), 2) END AS sales_share
FROM (
    SELECT age_group, customer_segment, count(*) AS total_customers,
           CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(total_sales) AS BIGINT) AS total_sales,
           CAST(sum(total_quantity) AS BIGINT) AS total_quantity
    FROM ({include:customer_report})
    GROUP BY age_group, customer_segment
)
