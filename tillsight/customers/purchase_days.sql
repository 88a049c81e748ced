-- Each customer's days with a clean line, beside their next such day.
-- uses: clean_lines
SELECT customer_id, order_date, sum(total_amount) AS amount,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
FROM clean_lines
GROUP BY customer_id, order_date
