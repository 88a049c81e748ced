-- uses: purchase_days
WITH rhythms AS (
    SELECT customer_id, count(*)::INT AS purchase_days,
           median(next_date - order_date) AS median_gap,
           (DATE '2024-04-01' - max(order_date))::INT AS recency,
           sum(amount)::DECIMAL(20, 2) AS monetary
    FROM purchase_days
    GROUP BY customer_id
)
SELECT *, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority
FROM rhythms
WHERE purchase_days >= 3 AND recency > 2 * median_gap
