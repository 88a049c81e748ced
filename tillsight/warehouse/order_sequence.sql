WITH orders AS (
    SELECT customer_id, order_id, customer_name, order_date,
           sum(total_amount)::DECIMAL(20, 2) AS total_amount
    FROM fact_sales
    JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, lag(total_amount) OVER history AS previous_order_amount,
       lead(total_amount) OVER history AS next_order_amount,
       (order_date - lag(order_date) OVER history)::INT AS days_since_last_order
FROM orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id)
