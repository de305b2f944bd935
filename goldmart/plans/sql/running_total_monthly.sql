SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER w // count(avg_price) OVER w AS BIGINT) AS moving_average_price
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(price) // count(price) AS BIGINT) AS avg_price
    FROM g_fact WHERE order_date IS NOT NULL GROUP BY 1
)
WINDOW w AS (ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
