WITH keys (table_name, key_1, key_2, has_null) AS (
    SELECT 'fact_sales', order_id, product_id, order_id IS NULL OR product_id IS NULL
    FROM fact_sales
    UNION ALL SELECT 'customer_feed', customer_id, NULL, customer_id IS NULL FROM customer_feed
    UNION ALL SELECT 'dim_customers', customer_id, NULL, customer_id IS NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id, NULL, product_id IS NULL FROM dim_products
    UNION ALL SELECT 'dim_store', store_id, NULL, store_id IS NULL FROM dim_store
    UNION ALL SELECT 'dim_category', category_id, NULL, category_id IS NULL FROM dim_category
    UNION ALL SELECT 'order_returns', return_id, NULL, return_id IS NULL FROM order_returns
)
SELECT table_name, key_1, key_2, count(*) AS row_count,
       if(has_null, 'null_key', 'duplicate_key') AS problem
FROM keys
GROUP BY table_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
