-- uses: joined_lines
SELECT order_id, customer_name, product_name, store_city, total_amount FROM joined_lines
