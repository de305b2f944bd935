SELECT product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity * unit_cost) AS BIGINT) AS total_cost,
       CAST(sum(sls_sales) - sum(sls_quantity * unit_cost) AS BIGINT) AS margin,
       CASE WHEN sum(sls_sales) != 0 THEN 100.0::DOUBLE * (sum(sls_sales) - sum(sls_quantity * unit_cost)) / sum(sls_sales) END AS margin_pct
FROM (
    SELECT upper(rtrim(s.sls_prd_key, ' ')) AS product_number, s.*, (
        SELECT arg_max(prd_cost, CASE WHEN prd_start_dt <= s.sls_order_dt THEN (1, date_diff('day', DATE '1900-01-01', prd_start_dt), prd_id, prd_cost)
                                      ELSE (0, -date_diff('day', DATE '1900-01-01', prd_start_dt), prd_id, prd_cost) END)
        FROM s_prd p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))) AS unit_cost
    FROM s_sales s WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
)
WHERE unit_cost IS NOT NULL
GROUP BY ALL
