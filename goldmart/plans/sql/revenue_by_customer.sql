SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM g_fact f LEFT JOIN g_cust c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, c.customer_key NULLS FIRST
