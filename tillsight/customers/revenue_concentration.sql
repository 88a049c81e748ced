-- uses: rfm_metrics
WITH running AS (
    SELECT customer_id, monetary, row_number() OVER by_spend AS position,
           (sum(monetary) OVER by_spend)::DECIMAL(20, 2) AS cumulative_revenue,
           sum(monetary) OVER () AS total
    FROM rfm_metrics
    WINDOW by_spend AS (ORDER BY monetary DESC, customer_id)
)
SELECT * EXCLUDE (total), cumulative_revenue::DOUBLE / total AS cumulative_share,
       CASE WHEN (cumulative_revenue - monetary) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - monetary) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS tier
FROM running
