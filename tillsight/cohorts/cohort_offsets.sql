-- uses: customer_cohorts
SELECT order_id, customer_id, order_date, total_amount, first_purchase_date, cohort_month,
       strftime(order_date, '%Y-%m') AS order_month,
       date_diff('month', first_purchase_date, order_date)::INT AS months_since_join
FROM clean_lines
JOIN customer_cohorts USING (customer_id)
