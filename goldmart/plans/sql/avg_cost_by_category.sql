SELECT CAST(sum(cost) // count(cost) AS BIGINT) AS avg_cost, min(category) AS category
FROM g_prod GROUP BY lower(rtrim(category, ' '))
