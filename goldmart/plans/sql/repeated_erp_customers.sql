SELECT min(cid) AS cid, count(*) AS row_count FROM erp_cust_az12
GROUP BY lower(rtrim(cid, ' ')) HAVING count(*) > 1
