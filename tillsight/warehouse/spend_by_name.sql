SELECT customer_name, sum(total_amount)::DECIMAL(20, 2) AS total_spent,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales
JOIN dim_customers USING (customer_id)
GROUP BY customer_name
