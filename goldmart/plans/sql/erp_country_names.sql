SELECT min(cntry) AS cntry FROM s_loc GROUP BY lower(rtrim(cntry, ' '))
