-- uses: clean_lines
SELECT customer_id, count(DISTINCT order_id) AS frequency,
       sum(total_amount)::DOUBLE / frequency AS avg_order_value,
       greatest(1, date_diff('month', min(order_date), DATE '2024-04-01'))::INT AS tenure_months,
       frequency / tenure_months AS orders_per_month,
       avg_order_value * orders_per_month * 12 AS clv_annual
FROM clean_lines
GROUP BY customer_id
