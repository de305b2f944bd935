SELECT 'bronze' AS layer, table_name, rows AS rows_read, rows AS rows_written, CAST(0 AS BIGINT) AS rows_rejected FROM (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows
    UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
    UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
    UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2)
)
