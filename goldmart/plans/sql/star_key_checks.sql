SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'gold_customer_key_repeated' AS check_name,
           (SELECT count(*) FROM (SELECT customer_key FROM g_cust GROUP BY customer_key HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'gold_product_key_repeated',
           (SELECT count(*) FROM (SELECT product_key FROM g_prod GROUP BY product_key HAVING count(*) > 1))
    UNION ALL SELECT 'gold_customer_id_repeated',
           (SELECT count(*) FROM (SELECT customer_id FROM g_cust WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL SELECT 'gold_product_number_repeated',
           (SELECT count(*) FROM (SELECT lower(rtrim(product_number, ' ')) FROM g_prod WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'gold_fact_without_customer', (SELECT count(*) FROM g_fact WHERE customer_key IS NULL)
    UNION ALL SELECT 'gold_fact_without_product', (SELECT count(*) FROM g_fact WHERE product_key IS NULL)
    UNION ALL SELECT 'gold_fact_unknown_customer_key',
           (SELECT count(*) FROM g_fact WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM g_cust))
    UNION ALL SELECT 'gold_fact_unknown_product_key',
           (SELECT count(*) FROM g_fact WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM g_prod))
)
