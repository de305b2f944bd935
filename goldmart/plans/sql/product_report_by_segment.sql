SELECT category, product_segment, total_products, total_sales, total_quantity_sold,
       CAST(total_sales // total_products AS BIGINT) AS avg_sales_per_product,
       CASE WHEN sum(total_sales) OVER () = 0 THEN NULL
            ELSE round(CAST(total_sales AS DOUBLE) * 100.0 / sum(total_sales) OVER (), 2) END AS sales_share
FROM (
    SELECT category, product_segment, count(*) AS total_products,
           CAST(sum(total_sales) AS BIGINT) AS total_sales, CAST(sum(total_quantity_sold) AS BIGINT) AS total_quantity_sold
    FROM ({include:product_report})
    GROUP BY category, product_segment
)
