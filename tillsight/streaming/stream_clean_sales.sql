-- uses: sales_feed_load
WITH enriched AS (
    SELECT feed_id, order_id, customer_id, order_date, total_amount, quantity,
           customer_name, city, state, product_name, category_id, store_city
    FROM sales_feed_load
    JOIN dim_customers USING (customer_id)
    JOIN dim_products USING (product_id)
    JOIN dim_store USING (store_id)
    WHERE status = 'loaded'
)
SELECT * FROM enriched WHERE total_amount > 0 AND quantity > 0 AND COLUMNS(*) IS NOT NULL
