WITH orders AS (
    SELECT customer_id, max(order_date) AS day, sum(total_amount) AS amount
    FROM fact_sales
    GROUP BY customer_id, order_id
)
SELECT customer_id, max(day) AS last_purchase, (DATE '2024-04-01' - max(day))::INT AS recency,
       count(*) AS frequency, sum(amount)::DECIMAL(20, 2) AS monetary
FROM orders
GROUP BY customer_id
