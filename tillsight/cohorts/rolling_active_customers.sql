-- uses: purchase_days
WITH recencies AS (
    SELECT as_of_date, min(as_of_date - order_date) AS recency
    FROM (SELECT DISTINCT order_date AS as_of_date FROM purchase_days)
    JOIN purchase_days ON order_date <= as_of_date
    GROUP BY as_of_date, customer_id
)
SELECT as_of_date, count(*) FILTER (recency = 0) AS buyers_that_day,
       count(*) FILTER (recency <= 30) AS recent_customers,
       count(*) FILTER (recency BETWEEN 31 AND 90) AS moderate_customers,
       count(*) FILTER (recency > 90) AS lapsed_customers
FROM recencies
GROUP BY as_of_date
