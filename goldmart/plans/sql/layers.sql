-- Clean and star-schema layers over the six source extracts, in DuckDB.
-- Text keys compare as the source system does: case and trailing blanks ignored.
s_cust AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE WHEN upper(rtrim(cst_marital_status, ' ')) = 'S' THEN 'Single'
                WHEN upper(rtrim(cst_marital_status, ' ')) = 'M' THEN 'Married'
                ELSE 'n/a' END AS cst_marital_status,
           CASE WHEN upper(rtrim(cst_gndr, ' ')) = 'M' THEN 'Male'
                WHEN upper(rtrim(cst_gndr, ' ')) = 'F' THEN 'Female'
                ELSE 'n/a' END AS cst_gndr,
           cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                     cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
        ) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    )
    WHERE rn = 1
),
s_prd AS (
    SELECT prd_id,
           replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
           substr(raw_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
                WHEN 'S' THEN 'Other Sales' ELSE 'n/a' END AS prd_line,
           prd_start_dt,
           next_start AS prd_end_dt
    FROM (
        SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt,
               lead(prd_start_dt) OVER (PARTITION BY lower(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS next_start
        FROM crm_prd_info
    )
),
s_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR (sls_price IS NOT NULL AND sls_sales != sls_quantity * abs(sls_price))
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
           sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price = 0
                THEN CASE WHEN sls_quantity != 0 THEN sls_sales // sls_quantity END
                ELSE abs(sls_price) END AS sls_price
    FROM crm_sales_details
),
s_az12 AS (
    SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(trim(cid, ' '), 4) ELSE cid END AS cid,
           CASE WHEN bdate > {as_of} THEN NULL ELSE bdate END AS bdate,
           CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
                WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
s_loc AS (
    SELECT CASE WHEN upper(cid) LIKE 'AW-%' THEN substr(trim(cid, ' '), 1, 2) || substr(trim(cid, ' '), 4) END AS cid,
           CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('USA', 'US', 'UNITED STATES') THEN 'United States of America'
                WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                ELSE trim(cntry, ' ') END AS cntry
    FROM erp_loc_a101
),
s_cat AS (
    SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance
    FROM erp_px_cat_g1v2
),
g_cust AS (
    SELECT CAST(row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                        last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
                        birth_date NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
           *
    FROM (
        SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS first_name,
               ci.cst_lastname AS last_name, la.cntry AS country, ci.cst_marital_status AS marital_status,
               CASE WHEN ci.cst_gndr != 'n/a' THEN ci.cst_gndr ELSE coalesce(ca.gen, 'n/a') END AS gender,
               ca.bdate AS birth_date, ci.cst_create_date AS create_date
        FROM s_cust ci
        LEFT JOIN s_az12 ca ON lower(rtrim(ci.cst_key, ' ')) = lower(rtrim(ca.cid, ' '))
        LEFT JOIN s_loc la ON lower(rtrim(ci.cst_key, ' ')) = lower(rtrim(la.cid, ' '))
    )
),
g_prod AS (
    SELECT CAST(row_number() OVER (
               ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                        product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                        sub_category NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
                        product_line NULLS FIRST) AS BIGINT) AS product_key,
           *
    FROM (
        SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
               p.cat_id AS category_id, c.cat AS category, c.subcat AS sub_category, c.maintenance,
               p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
        FROM s_prd p
        LEFT JOIN s_cat c ON lower(rtrim(p.cat_id, ' ')) = lower(rtrim(c.id, ' '))
        WHERE p.prd_end_dt IS NULL
    )
),
g_fact AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM s_sales s
    LEFT JOIN g_prod p ON lower(rtrim(s.sls_prd_key, ' ')) = lower(rtrim(p.product_number, ' '))
    LEFT JOIN g_cust c ON s.sls_cust_id = c.customer_id
)
