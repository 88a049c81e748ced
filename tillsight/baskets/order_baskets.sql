-- uses: clean_lines
SELECT order_id, list_sort(list(DISTINCT product_name)) AS items, len(items)::INT AS item_count,
       count(*) AS line_count
FROM clean_lines
GROUP BY order_id
