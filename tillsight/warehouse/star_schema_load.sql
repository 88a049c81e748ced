WITH checked (table_name, id, nulls, rejected) AS (
    SELECT 'fact_sales', order_id,
           list_sum([(customer_id IS NULL)::INT, (product_id IS NULL)::INT,
                     (store_id IS NULL)::INT, (order_date IS NULL)::INT,
                     (quantity IS NULL)::INT, (total_amount IS NULL)::INT]),
           false
    FROM fact_sales
    UNION ALL
    SELECT 'dim_customers', customer_id,
           (customer_name IS NULL)::INT + (city IS NULL)::INT + (state IS NULL)::INT
               + (signup_date IS NULL)::INT,
           length(customer_name) > 100 OR length(city) > 50 OR length(state) > 50
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_id,
           (product_name IS NULL)::INT + (category_id IS NULL)::INT + (price IS NULL)::INT,
           length(product_name) > 100
    FROM dim_products
    UNION ALL
    SELECT 'dim_store', store_id, (store_city IS NULL)::INT, length(store_city) > 50
    FROM dim_store
    UNION ALL
    SELECT 'dim_category', category_id, (category_name IS NULL)::INT, length(category_name) > 50
    FROM dim_category
    UNION ALL
    SELECT 'order_returns', return_id,
           (order_id IS NULL)::INT + (return_date IS NULL)::INT + (reason IS NULL)::INT,
           length(reason) > 100
    FROM order_returns
)
SELECT table_name,
       count(id) FILTER (rejected IS NOT TRUE) AS row_count,
       count(DISTINCT id) FILTER (rejected IS NOT TRUE) AS distinct_keys,
       coalesce(sum(nulls) FILTER (rejected IS NOT TRUE), 0)::BIGINT AS null_cells,
       count(id) FILTER (rejected) AS rejected_rows
FROM unnest(['fact_sales', 'dim_customers', 'dim_products', 'dim_store', 'dim_category',
             'order_returns']) AS inputs (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
