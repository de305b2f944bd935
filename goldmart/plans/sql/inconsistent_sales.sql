SELECT sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR (sls_price IS NOT NULL AND sls_sales != sls_quantity * abs(sls_price))
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales_new,
       CASE WHEN sls_price IS NULL OR sls_price = 0 THEN CASE WHEN sls_quantity != 0 THEN sls_sales // sls_quantity END
            ELSE abs(sls_price) END AS sls_price_new
FROM s_sales
WHERE coalesce(sls_sales != sls_quantity * sls_price OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0, TRUE)
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
