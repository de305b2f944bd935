SELECT cost_range, count(product_key) AS total_products
FROM (
    SELECT product_key,
           CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
                WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range
    FROM g_prod
)
GROUP BY cost_range ORDER BY total_products DESC, cost_range
