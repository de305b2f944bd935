SELECT DISTINCT CASE WHEN bdate > {as_of} THEN NULL ELSE bdate END AS bdate FROM erp_cust_az12
