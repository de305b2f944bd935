SELECT * EXCLUDE (y) FROM (
    SELECT CAST(year(c.d) AS INTEGER) AS order_year, count(*) AS raw_lines, CAST(coalesce(sum(raw), 0) AS BIGINT) AS raw_sales,
           CAST(coalesce(sum(clean), 0) AS BIGINT) AS clean_sales, count(*) FILTER (copy > 1) AS repeated_lines,
           CAST(coalesce(sum(clean) FILTER (copy > 1), 0) AS BIGINT) AS repeated_sales
    FROM (SELECT r.sls_sales AS raw, s.sls_sales AS clean, s.sls_order_dt AS d, row_number() OVER (PARTITION BY r) AS copy
          FROM crm_sales_details r POSITIONAL JOIN s_sales s) c
    GROUP BY ALL
) LEFT JOIN (
    SELECT CAST(year(order_date) AS INTEGER) AS y, count(*) AS fact_lines, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS fact_sales,
           CAST(coalesce(sum(sales_amount) FILTER (product_key IS NULL), 0) AS BIGINT) AS no_product_sales,
           CAST(coalesce(sum(sales_amount) FILTER (customer_key IS NULL), 0) AS BIGINT) AS no_customer_sales
    FROM g_fact GROUP BY ALL
) ON y IS NOT DISTINCT FROM order_year
