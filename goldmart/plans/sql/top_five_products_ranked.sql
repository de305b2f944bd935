SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST) AS BIGINT) AS rank_products,
           product_name, total_revenue
    FROM (
    SELECT min(p.product_name) AS product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM g_fact f LEFT JOIN g_prod p ON f.product_key = p.product_key
    GROUP BY lower(rtrim(p.product_name, ' '))
    )
)
WHERE rank_products <= 5 ORDER BY rank_products
