SELECT cst_id, count(*) AS row_count FROM s_cust GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
