WITH winners AS (
    SELECT *
    FROM customer_feed
    WHERE customer_id IS NOT NULL
      AND (length(customer_name) > 100 OR length(city) > 50 OR length(state) > 50) IS NOT TRUE
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_id, customer_name, city, state, signup_date,
       if(customer_id IN (SELECT customer_id FROM dim_customers), 'updated', 'inserted') AS outcome,
       change_id
FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM dim_customers ANTI JOIN winners USING (customer_id)
