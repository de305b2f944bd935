SELECT min(category) AS category, min(sub_category) AS sub_category, min(product_name) AS product_name
FROM g_prod
GROUP BY lower(rtrim(category, ' ')), lower(rtrim(sub_category, ' ')), lower(rtrim(product_name, ' '))
