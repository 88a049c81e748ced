-- The reports see only the dimension rows that are within their text limits.
WITH customers AS (
    FROM dim_customers
    WHERE (length(customer_name) > 100 OR length(city) > 50 OR length(state) > 50) IS NOT TRUE
), products AS (
    FROM dim_products WHERE (length(product_name) > 100) IS NOT TRUE
), known AS (
    FROM fact_sales JOIN customers USING (customer_id)
), leaders AS (
    SELECT sum(total_amount) AS revenue
    FROM fact_sales
    JOIN products USING (product_id)
    JOIN dim_category USING (category_id)
    WHERE (length(category_name) > 50) IS NOT TRUE
    GROUP BY category_id, product_name
    QUALIFY rank() OVER (PARTITION BY category_id ORDER BY revenue DESC NULLS LAST) = 1
), totals (report, row_count, amount_total) AS (
    SELECT 'order_details', count(*), sum(total_amount)
    FROM known
    JOIN products USING (product_id)
    JOIN dim_store USING (store_id)
    WHERE (length(store_city) > 50) IS NOT TRUE
    UNION ALL
    SELECT 'rfm_raw', count(DISTINCT [customer_id]), sum(total_amount) FROM fact_sales
    UNION ALL
    SELECT 'customer_profile_view', (SELECT count(*) FROM customers), sum(total_amount) FROM known
    UNION ALL
    SELECT 'customer_rankings', count(DISTINCT [customer_name]), sum(total_amount) FROM known
    UNION ALL
    SELECT 'order_sequence', count(DISTINCT (customer_id, order_id, order_date)), sum(total_amount)
    FROM known
    UNION ALL
    SELECT 'labelled_rfm', count(DISTINCT customer_id), sum(total_amount) FROM known
    UNION ALL
    SELECT 'top_product_per_category', count(*), sum(revenue) FROM leaders
    UNION ALL
    SELECT 'rfm_report', count(DISTINCT customer_id), sum(total_amount) FROM known
)
SELECT report, row_count, amount_total::DECIMAL(38, 2) AS amount_total FROM totals
