SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8 OR sls_order_dt > 20500101
