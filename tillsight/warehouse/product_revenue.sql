SELECT category_id, category_name, product_name,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS times_sold
FROM fact_sales
JOIN dim_products USING (product_id)
JOIN dim_category USING (category_id)
GROUP BY ALL
