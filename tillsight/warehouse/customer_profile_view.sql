-- DuckDB divides decimals in floating point, so the average is rounded in whole cents.
-- uses: rfm_raw
SELECT dim_customers.*, coalesce(frequency, 0) AS total_orders, monetary AS total_spent,
       last_purchase AS last_purchase_date, recency AS days_since_purchase,
       ((sign(monetary) * ((abs(monetary * 200)::BIGINT + frequency) // (2 * frequency)))
           * 0.01)::DECIMAL(20, 2) AS avg_order_value
FROM dim_customers
LEFT JOIN rfm_raw USING (customer_id)
