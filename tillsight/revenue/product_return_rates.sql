-- uses: basket_items
WITH outcomes AS (
    SELECT product_name, order_id, return_id, nullif(lower(trim(reason, ' ')), '') AS reason
    FROM basket_items
    LEFT JOIN order_returns USING (order_id)
), usual AS (
    SELECT product_name, reason AS top_reason
    FROM outcomes
    WHERE reason IS NOT NULL
    GROUP BY product_name, reason
    QUALIFY row_number()
        OVER (PARTITION BY product_name ORDER BY count(DISTINCT order_id) DESC, reason) = 1
)
SELECT product_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (return_id IS NOT NULL) AS returned_orders,
       returned_orders / order_count AS return_rate, top_reason
FROM outcomes
LEFT JOIN usual USING (product_name)
GROUP BY product_name, top_reason
