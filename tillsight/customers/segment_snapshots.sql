-- Each known buyer's threshold segment on the first of each month, from the lines before it.
WITH snapshots AS (
    SELECT day::DATE AS snapshot_date
    FROM generate_series(DATE '2022-05-01', DATE '2024-04-01', INTERVAL 1 MONTH) AS days (day)
), measured AS (
    SELECT snapshot_date, customer_id, min(snapshot_date - order_date) AS recency,
           count(DISTINCT order_id) AS frequency, sum(total_amount) AS monetary
    FROM fact_sales
    JOIN dim_customers USING (customer_id)
    JOIN snapshots ON order_date < snapshot_date
    GROUP BY ALL
)
SELECT *,
       CASE WHEN frequency >= 2 THEN if(recency <= 30, 'Champion', 'Loyal Customer')
            WHEN recency <= 30 THEN 'Recent Customer'
            WHEN recency > 90 THEN 'Churn Risk'
            ELSE 'Average' END AS segment
FROM measured
