-- uses: clean_lines
SELECT order_date, city, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       sum(quantity)::BIGINT AS units, count(*) AS line_count
FROM clean_lines
GROUP BY order_date, city
