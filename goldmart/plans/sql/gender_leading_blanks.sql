SELECT cst_gndr FROM s_cust WHERE rtrim(cst_gndr, ' ') != trim(cst_gndr, ' ')
