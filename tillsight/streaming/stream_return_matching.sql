WITH orders AS (
    SELECT order_id, min(order_date) AS order_date,
           sum(total_amount)::DECIMAL(20, 2) AS order_amount
    FROM fact_sales
    GROUP BY order_id
)
SELECT return_id, order_id, return_date, order_date, order_amount,
       (return_date - order_date)::INT AS days_to_return,
       CASE WHEN orders.order_id IS NULL THEN 'no_order'
            WHEN days_to_return IS NULL THEN 'undated'
            WHEN days_to_return < 0 THEN 'before_order'
            ELSE 'matched' END AS status
FROM order_returns
LEFT JOIN orders USING (order_id)
