-- The columns of the live customer view that don't depend on the day of reading.
-- uses: rfm_incremental_refresh
SELECT dim_customers.*, coalesce(frequency, 0) AS total_orders, monetary AS total_spent,
       last_purchase AS last_purchase_date,
       ((sign(monetary) * ((abs(monetary * 200)::BIGINT + frequency) // (2 * frequency)))
           * 0.01)::DECIMAL(20, 2) AS avg_order_value
FROM dim_customers
LEFT JOIN rfm_incremental_refresh USING (customer_id)
