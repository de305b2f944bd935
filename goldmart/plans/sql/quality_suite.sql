SELECT check_name, violations, violations = 0 AS passed FROM (
    SELECT 'dq_cust_dup_pk' AS check_name, (SELECT count(*) FROM (SELECT cst_id FROM s_cust GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)) AS violations
    UNION ALL SELECT 'dq_cust_gender_spaces', (SELECT count(*) FROM s_cust WHERE rtrim(cst_gndr, ' ') != trim(cst_gndr, ' '))
    UNION ALL SELECT 'dq_prd_dup_pk_bronze', (SELECT count(*) FROM (SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL))
    UNION ALL SELECT 'dq_prd_name_spaces', (SELECT count(*) FROM crm_prd_info WHERE rtrim(prd_nm, ' ') != trim(prd_nm, ' '))
    UNION ALL SELECT 'dq_prd_cost_bronze', (SELECT count(*) FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL)
    UNION ALL SELECT 'dq_prd_dup_pk_silver', (SELECT count(*) FROM (SELECT prd_id FROM s_prd GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL))
    UNION ALL SELECT 'dq_prd_cost_silver', (SELECT count(*) FROM s_prd WHERE prd_cost < 0 OR prd_cost IS NULL)
    UNION ALL SELECT 'dq_sales_orphan_customers', (SELECT count(*) FROM crm_sales_details
        WHERE sls_cust_id IS NOT NULL AND sls_cust_id NOT IN (SELECT cst_id FROM s_cust))
    UNION ALL SELECT 'dq_sales_bad_dates', (SELECT count(*) FROM crm_sales_details
        WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8 OR sls_order_dt > 205000101)
    UNION ALL SELECT 'dq_sales_consistency', (SELECT count(*) FROM s_sales
        WHERE coalesce(sls_sales != sls_quantity * sls_price OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0, TRUE)
           OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL)
    UNION ALL SELECT 'dq_erp_cust_dup', (SELECT count(*) FROM (SELECT 1 FROM erp_cust_az12 GROUP BY lower(rtrim(cid, ' ')) HAVING count(*) > 1))
)
