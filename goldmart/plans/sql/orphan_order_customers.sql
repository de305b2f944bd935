SELECT sls_cust_id FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL AND sls_cust_id NOT IN (SELECT cst_id FROM s_cust)
