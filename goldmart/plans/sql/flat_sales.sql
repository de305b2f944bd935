SELECT order_number, order_date, shipping_date, due_date, sales_amount, quantity, f.price,
       customer_id, customer_number, first_name, last_name, country, marital_status, gender, birth_date,
       product_number, product_name, category, sub_category, maintenance, product_line, cost
FROM g_fact f LEFT JOIN g_cust USING (customer_key) LEFT JOIN g_prod USING (product_key)
