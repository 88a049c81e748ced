-- uses: clean_lines
WITH lines AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS joined
    FROM clean_lines
    WHERE order_date < '2024-04-01'
), entrants AS (
    SELECT DISTINCT customer_id, category_id, joined FROM lines WHERE order_date = joined
), cells AS (
    SELECT entrants.category_id,
           date_diff('month', lines.joined, order_date)::INT AS months_since_join,
           count(DISTINCT customer_id) AS active_customers
    FROM entrants
    JOIN lines USING (customer_id)
    GROUP BY ALL
)
SELECT category_id, months_since_join, active_customers, count(*) AS eligible_customers,
       active_customers / count(*) AS retention
FROM cells
JOIN entrants USING (category_id)
WHERE date_diff('month', joined, DATE '2024-03-31') >= months_since_join
GROUP BY category_id, months_since_join, active_customers
