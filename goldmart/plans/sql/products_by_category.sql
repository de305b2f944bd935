SELECT min(category) AS category, count(product_id) AS total_products
FROM g_prod GROUP BY lower(rtrim(category, ' '))
ORDER BY total_products DESC NULLS LAST, category NULLS FIRST
