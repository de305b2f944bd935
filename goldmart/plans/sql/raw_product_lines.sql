SELECT min(prd_line) AS prd_line FROM crm_prd_info GROUP BY lower(rtrim(prd_line, ' '))
