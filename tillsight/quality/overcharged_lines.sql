SELECT order_id, customer_id, product_id, quantity,
       (price::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS list_amount, total_amount
FROM fact_sales
JOIN dim_products USING (product_id)
WHERE price > 0 AND quantity > 0 AND total_amount >= 5 * list_amount
