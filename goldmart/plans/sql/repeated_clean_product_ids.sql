SELECT prd_id, count(*) AS row_count FROM s_prd GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
