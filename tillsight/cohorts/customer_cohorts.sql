-- uses: clean_lines
SELECT customer_id, min(order_date) AS first_purchase_date,
       strftime(min(order_date), '%Y-%m') AS cohort_month
FROM clean_lines
GROUP BY customer_id
