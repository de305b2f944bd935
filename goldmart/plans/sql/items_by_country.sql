SELECT min(c.country) AS country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM g_fact f LEFT JOIN g_cust c ON f.customer_key = c.customer_key
GROUP BY lower(rtrim(c.country, ' '))
ORDER BY total_sold_items DESC NULLS LAST, country NULLS FIRST
