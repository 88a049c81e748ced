-- uses: basket_items
SELECT order_id, (SELECT count(DISTINCT product_name) FROM basket_items)::INT AS width,
       list(number::INT ORDER BY number) AS true_columns
FROM (SELECT *, dense_rank() OVER (ORDER BY product_name) - 1 AS number FROM basket_items)
GROUP BY order_id
