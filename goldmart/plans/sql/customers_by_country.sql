SELECT min(country) AS country, count(customer_id) AS total_customers
FROM g_cust GROUP BY lower(rtrim(country, ' '))
ORDER BY total_customers DESC NULLS LAST, country NULLS FIRST
