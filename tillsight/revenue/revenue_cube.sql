-- uses: clean_lines
SELECT strftime(order_date, '%Y-%m') AS order_month, city, category_id,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM clean_lines
GROUP BY CUBE (order_month, city, category_id)
HAVING count(*) > 0
