SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b, orders_both / a.n AS confidence_a_to_b,
       orders_both / b.n AS confidence_b_to_a, orders_both * CAST(t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM (
    SELECT x.p AS product_a, y.p AS product_b, count(DISTINCT x.o) AS orders_both
    FROM (SELECT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details) x
    JOIN (SELECT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details) y ON x.o = y.o AND x.p < y.p
    GROUP BY ALL
)
JOIN (SELECT upper(rtrim(sls_prd_key, ' ')) AS p, count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS n FROM crm_sales_details GROUP BY ALL) a ON a.p = product_a
JOIN (SELECT upper(rtrim(sls_prd_key, ' ')) AS p, count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS n FROM crm_sales_details GROUP BY ALL) b ON b.p = product_b
CROSS JOIN (SELECT count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS n FROM crm_sales_details
            WHERE upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM s_prd)) t
WHERE product_a IN (SELECT upper(rtrim(prd_key, ' ')) FROM s_prd) AND product_b IN (SELECT upper(rtrim(prd_key, ' ')) FROM s_prd)
