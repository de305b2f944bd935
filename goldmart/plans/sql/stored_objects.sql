SELECT layer AS table_schema, table_name, 'BASE TABLE' AS table_type, row_count FROM (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS row_count
    UNION ALL SELECT 'bronze', 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
    UNION ALL SELECT 'bronze', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
    UNION ALL SELECT 'bronze', 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
    UNION ALL SELECT 'bronze', 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2)
    UNION ALL SELECT 'silver', 'crm_cust_info', (SELECT count(*) FROM s_cust)
    UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM s_prd)
    UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM s_sales)
    UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM s_az12)
    UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM s_loc)
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM s_cat)
    UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM g_cust)
    UNION ALL SELECT 'gold', 'dim_product', (SELECT count(*) FROM g_prod)
    UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM g_fact)
    UNION ALL SELECT 'gold', 'report', (SELECT count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END)
        FROM g_fact WHERE order_date IS NOT NULL)
    UNION ALL SELECT 'gold', 'product_report', (SELECT count(DISTINCT product_key) + max(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END)
        FROM g_fact WHERE order_date IS NOT NULL)
)
