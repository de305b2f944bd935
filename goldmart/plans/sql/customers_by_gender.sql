SELECT min(gender) AS gender, count(customer_id) AS total_customers
FROM g_cust GROUP BY lower(rtrim(gender, ' '))
ORDER BY total_customers DESC NULLS LAST, gender NULLS FIRST
