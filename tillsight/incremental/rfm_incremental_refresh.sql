-- uses: all_lines
SELECT customer_id, max(order_date) AS last_purchase,
       (DATE '2024-07-01' - last_purchase)::INT AS recency, count(DISTINCT order_id) AS frequency,
       sum(total_amount)::DECIMAL(20, 2) AS monetary, count(feed_id) AS added_lines
FROM all_lines
GROUP BY customer_id
