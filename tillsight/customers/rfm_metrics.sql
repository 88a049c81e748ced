-- uses: clean_lines
SELECT customer_id, (DATE '2024-04-01' - max(order_date))::INT AS recency,
       count(DISTINCT order_id) AS frequency, sum(total_amount)::DECIMAL(20, 2) AS monetary
FROM clean_lines
GROUP BY customer_id
