-- uses: customer_segments, customer_cohorts, rfm_net_of_returns
WITH favourites AS (
    SELECT customer_id, category_id AS favourite_category_id
    FROM clean_lines
    GROUP BY customer_id, category_id
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY sum(total_amount) DESC, category_id) = 1
)
SELECT customer_id, account.customer_name, segment, rfm_score, monetary, clv_projected,
       cohort_month, favourite_category_id,
       (SELECT count(DISTINCT product_name) FROM clean_lines
        WHERE clean_lines.customer_id = account.customer_id) AS distinct_products,
       coalesce(returned_orders, 0) AS returned_orders
FROM dim_customers AS account
LEFT JOIN customer_segments USING (customer_id)
LEFT JOIN customer_cohorts USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN rfm_net_of_returns USING (customer_id)
