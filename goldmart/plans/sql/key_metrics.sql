SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM g_fact
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM g_fact
UNION ALL SELECT 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM g_fact
UNION ALL SELECT 'Total Nr. Orders', count(DISTINCT order_number) FROM g_fact
UNION ALL SELECT 'Total Nr. Products', count(DISTINCT lower(rtrim(product_name, ' '))) FROM g_prod
UNION ALL SELECT 'Total Nr. Customers', count(DISTINCT customer_key) FROM g_cust
