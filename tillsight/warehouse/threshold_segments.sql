-- Each known buyer's measures and segment by the fixed thresholds.
-- uses: rfm_raw
SELECT customer_id, customer_name, city, recency, frequency, monetary,
       CASE WHEN frequency >= 2 THEN if(recency <= 30, 'Champion', 'Loyal Customer')
            WHEN recency <= 30 THEN 'Recent Customer'
            WHEN recency > 90 THEN 'Churn Risk'
            ELSE 'Average' END AS segment
FROM rfm_raw
JOIN dim_customers USING (customer_id)
