-- uses: cohort_counts
SELECT cohort_month, months_since_join, cohort_size, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER so_far)::DECIMAL(20, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_size AS value_per_customer
FROM cohort_offsets
JOIN cohort_counts USING (cohort_month, months_since_join)
GROUP BY cohort_month, months_since_join, cohort_size
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since_join)
