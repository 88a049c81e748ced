-- uses: customer_segments
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY segment, product_name) AS holders,
           count(DISTINCT (customer_id, order_id)) OVER (PARTITION BY segment) AS baskets
    FROM (SELECT DISTINCT segment, customer_id, order_id, product_name
          FROM clean_lines
          JOIN customer_segments USING (customer_id))
)
SELECT a.segment, a.product_name AS product_a, b.product_name AS product_b,
       count(*) AS basket_count, count(*) / a.baskets AS support,
       support / (a.holders / a.baskets) / (b.holders / a.baskets) AS lift
FROM held AS a
JOIN held AS b USING (customer_id, order_id)
WHERE a.product_name < b.product_name
GROUP BY a.segment, a.product_name, b.product_name, a.baskets, a.holders, b.holders
HAVING count(*) >= 5 AND count(*) * 500 >= a.baskets
   AND count(*) * a.baskets >= a.holders * b.holders
