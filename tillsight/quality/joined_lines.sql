-- Every order line with a known customer, product and store, with their details.
SELECT fact_sales.*, customer_name, city, state, product_name, category_id, store_city
FROM fact_sales
JOIN dim_customers USING (customer_id)
JOIN dim_products USING (product_id)
JOIN dim_store USING (store_id)
