SELECT * REPLACE (CAST(date_diff('month', last_order_date, {as_of}) AS INTEGER) AS recency) FROM ({include:customer_report})
