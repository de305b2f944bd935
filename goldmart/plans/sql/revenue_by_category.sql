SELECT min(p.category) AS category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM g_fact f LEFT JOIN g_prod p ON f.product_key = p.product_key
GROUP BY lower(rtrim(p.category, ' '))
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
