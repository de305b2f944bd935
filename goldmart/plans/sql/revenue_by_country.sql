SELECT min(c.country) AS country, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM g_fact f LEFT JOIN g_cust c ON f.customer_key = c.customer_key
GROUP BY lower(rtrim(c.country, ' '))
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST
