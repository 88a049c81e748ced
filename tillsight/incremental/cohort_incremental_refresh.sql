-- uses: all_lines, cohort_counts
WITH lines AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS joined
    FROM all_lines
    JOIN dim_customers USING (customer_id)
    JOIN dim_products USING (product_id)
    JOIN dim_store USING (store_id)
    WHERE total_amount > 0 AND quantity > 0
      AND COLUMNS(* EXCLUDE (feed_id, signup_date, price)) IS NOT NULL
), cells AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month,
           date_diff('month', joined, order_date)::INT AS months_since_join,
           count(DISTINCT customer_id) AS buyers
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, months_since_join, coalesce(num_customers, 0) AS customers_before,
       coalesce(buyers, 0) AS customers_after
FROM cohort_counts
FULL JOIN cells USING (cohort_month, months_since_join)
