SELECT prd_nm FROM crm_prd_info WHERE rtrim(prd_nm, ' ') != trim(prd_nm, ' ')
