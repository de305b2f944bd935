SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(trim(cid, ' '), 4) ELSE cid END AS cid FROM erp_cust_az12
