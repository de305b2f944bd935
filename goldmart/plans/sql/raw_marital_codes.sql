SELECT min(cst_marital_status) AS cst_marital_status FROM crm_cust_info GROUP BY lower(rtrim(cst_marital_status, ' '))
