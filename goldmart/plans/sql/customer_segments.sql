SELECT customer_rank, count(*) AS total
FROM (
    SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_rank
    FROM (
        SELECT c.customer_key, sum(f.sales_amount) AS spending,
               date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
        FROM g_cust c LEFT JOIN g_fact f ON f.customer_key = c.customer_key
        GROUP BY c.customer_key
    )
)
GROUP BY customer_rank ORDER BY total, customer_rank
