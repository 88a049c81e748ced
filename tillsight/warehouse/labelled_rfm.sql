-- uses: rfm_raw
SELECT customer_id, recency, frequency, monetary,
       if(recency <= 30, 'Recent buyer', if(recency <= 90, 'Moderate', 'Lapsed')) AS recency_label,
       if(monetary >= 60000, 'High value', if(monetary >= 10000, 'Mid value', 'Low value'))
           AS monetary_label,
       customer_name, city, state
FROM rfm_raw
JOIN dim_customers USING (customer_id)
