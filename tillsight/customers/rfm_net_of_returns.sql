-- uses: clean_lines
WITH flagged AS (
    SELECT *, EXISTS (FROM order_returns WHERE order_id = clean_lines.order_id) AS returned
    FROM clean_lines
)
SELECT customer_id, count(DISTINCT order_id) FILTER (returned) AS returned_orders,
       sum(if(returned, total_amount, 0))::DECIMAL(20, 2) AS returned_amount,
       (DATE '2024-04-01' - max(order_date) FILTER (NOT returned))::INT AS net_recency,
       count(DISTINCT order_id) FILTER (NOT returned) AS net_frequency,
       sum(if(returned, 0, total_amount))::DECIMAL(20, 2) AS net_monetary
FROM flagged
GROUP BY customer_id
