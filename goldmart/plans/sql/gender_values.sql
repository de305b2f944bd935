SELECT min(cst_gndr) AS cst_gndr FROM s_cust GROUP BY lower(rtrim(cst_gndr, ' '))
