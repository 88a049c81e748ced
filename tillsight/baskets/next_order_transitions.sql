-- uses: clean_lines
WITH held AS (
    SELECT DISTINCT customer_id, product_name,
           dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS visit
    FROM clean_lines
), steps AS (
    SELECT a.customer_id, a.visit, a.product_name AS from_product, b.product_name AS to_product
    FROM held AS a
    JOIN held AS b ON a.customer_id = b.customer_id AND b.visit = a.visit + 1
)
SELECT from_product, to_product, count(*) AS step_count, count(DISTINCT customer_id) AS customers,
       count(*) / any_value(departures) AS probability
FROM steps
JOIN (SELECT from_product, count(DISTINCT (customer_id, visit)) AS departures
      FROM steps
      GROUP BY from_product) USING (from_product)
GROUP BY from_product, to_product
HAVING count(*) >= 5
