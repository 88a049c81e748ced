-- uses: joined_lines
SELECT order_id, customer_id, order_date, total_amount, quantity,
       customer_name, city, state, product_name, category_id, store_city
FROM joined_lines
