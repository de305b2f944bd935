SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM g_cust) AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM g_prod)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM g_fact)
