SELECT order_year, product_name, total_sales,
       avg_sales AS average_price,
       total_sales - avg_sales AS diff_avg,
       CASE WHEN total_sales - avg_sales > 0 THEN 'Above average'
            WHEN total_sales - avg_sales < 0 THEN 'Below average' ELSE 'Average' END AS avg_change,
       py_sale,
       total_sales - py_sale AS diff_py_sale,
       CASE WHEN total_sales - py_sale > 0 THEN 'Better than last year'
            WHEN total_sales - py_sale < 0 THEN 'Worse than last year' ELSE 'Same as last year' END AS py_change
FROM (
    SELECT *, CAST(sum(total_sales) OVER (PARTITION BY name_key) // count(total_sales) OVER (PARTITION BY name_key) AS BIGINT) AS avg_sales,
           lag(total_sales) OVER (PARTITION BY name_key ORDER BY order_year) AS py_sale
    FROM (
        SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, lower(rtrim(p.product_name, ' ')) AS name_key,
               min(p.product_name) AS product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM g_fact f LEFT JOIN g_prod p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL
        GROUP BY 1, 2
    )
)
ORDER BY product_name NULLS FIRST, order_year
