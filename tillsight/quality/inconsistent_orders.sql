SELECT order_id, count(*) AS line_count, count(DISTINCT customer_id) > 1 AS customer_differs,
       count(DISTINCT store_id) > 1 AS store_differs, count(DISTINCT order_date) > 1 AS date_differs
FROM fact_sales
GROUP BY order_id
HAVING customer_differs OR store_differs OR date_differs
