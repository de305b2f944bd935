SELECT cohort_month, months_since, max(count(DISTINCT sls_cust_id)) OVER (PARTITION BY cohort_month) AS cohort_size,
       count(DISTINCT sls_cust_id) AS active_customers, count(DISTINCT sls_cust_id) / cohort_size AS retention,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
FROM (
    SELECT sls_cust_id, sls_sales, CAST(date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS DATE) AS cohort_month,
           CAST(date_diff('month', cohort_month, sls_order_dt) AS INTEGER) AS months_since
    FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM s_cust)
)
GROUP BY cohort_month, months_since
