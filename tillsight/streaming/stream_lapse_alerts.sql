-- uses: purchase_days
SELECT customer_id, order_date AS last_purchase, order_date + 91 AS lapse_date,
       next_date AS came_back_on
FROM purchase_days
WHERE lapse_date <= '2024-04-01' AND (next_date IS NULL OR next_date > lapse_date)
