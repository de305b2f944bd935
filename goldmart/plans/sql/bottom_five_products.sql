SELECT * FROM (
    SELECT min(p.product_name) AS product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM g_fact f LEFT JOIN g_prod p ON f.product_key = p.product_key
    GROUP BY lower(rtrim(p.product_name, ' '))
)
ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5
