SELECT category, total_sales, overall_sales,
       coalesce(regexp_replace(regexp_replace(printf('%.2f', round(100.0 * total_sales / overall_sales, 2)), '0+$', ''), '\.$', ''), '') || '%'
           AS percentage_of_total
FROM (
    SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
    FROM (
        SELECT lower(rtrim(p.category, ' ')) AS cat_key, min(p.category) AS category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM g_fact f LEFT JOIN g_prod p ON f.product_key = p.product_key
        GROUP BY 1
    )
)
